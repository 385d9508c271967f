WITH wrong AS (
    SELECT *,
    $name_parts
    FROM ($judged_charges)
    WHERE checked AND NOT fits AND caller_prefix IS NOT NULL
),
measured AS (
    SELECT caller_prefix, report_month, cost - (
        SELECT allowed
        FROM (
            SELECT if(unit_seconds > 0, greatest(w.duration, 0) / unit_seconds, 1) AS units,
                   round(greatest(min_price * units, least(max_price * units, w.cost))) AS allowed
            FROM tariffs t WHERE t.service_type = w.service_type
        )
        ORDER BY abs(allowed - w.cost), allowed LIMIT 1
    ) AS excess
    FROM wrong w
    WHERE grain <> 'invalid'
)
SELECT caller_prefix, report_month, count(*) AS wrong_charges,
       sum(greatest(excess, 0)::DECIMAL(18, 2))::DOUBLE AS overcharged,
       sum(greatest(-excess, 0)::DECIMAL(18, 2))::DOUBLE AS undercharged
FROM measured
GROUP BY ALL
