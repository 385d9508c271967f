WITH records AS ($dated_records),
horizon AS (SELECT max(event_date) FROM records),
silent AS (
    SELECT station_id, unnest(generate_series(min(event_date), (FROM horizon), INTERVAL 1 DAY))::DATE AS day
    FROM records
    WHERE station_id IS NOT NULL
    GROUP BY station_id
    EXCEPT
    SELECT station_id, event_date FROM records
)
SELECT station_id, min(day) AS first_date, max(day) AS last_date, count(*)::INTEGER AS silent_days,
       max(day) = (FROM horizon) AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INTEGER AS run FROM silent)
GROUP BY station_id, run
