SELECT station_id, calls, mean_sec,
       sorted[(50 * calls + 99) // 100] AS p50_sec,
       sorted[(90 * calls + 99) // 100] AS p90_sec,
       sorted[(99 * calls + 99) // 100] AS p99_sec,
       sorted[calls] AS max_sec
FROM (
    SELECT station_id, count(*) AS calls, avg(duration) AS mean_sec, list(duration ORDER BY duration) AS sorted
    FROM cdr_raw
    WHERE service_type = 'Call' AND duration IS NOT NULL
    GROUP BY ALL
)
