WITH homes AS (
    SELECT caller_prefix, date_trunc('month', event_date) AS month_start, station_id,
           sum(count(*)) OVER (PARTITION BY caller_prefix, month_start) AS records
    FROM ($dated_records)
    WHERE caller_prefix IS NOT NULL AND station_id IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY records >= 5 AND 2 * count(*) > records
)
SELECT strftime(later.month_start, '%Y-%m') AS report_month, earlier.station_id AS from_station,
       later.station_id AS to_station, count(*) AS moved_callers, sum(later.records)::BIGINT AS moved_records
FROM homes earlier
JOIN homes later ON later.caller_prefix = earlier.caller_prefix AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
WHERE earlier.station_id <> later.station_id
GROUP BY ALL
