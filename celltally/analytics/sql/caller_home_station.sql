SELECT caller_prefix, first(station_id ORDER BY n DESC, station_id) AS home_station,
       sum(n)::BIGINT AS total_records, count(*) AS stations_used, max(n) / sum(n) AS home_share
FROM (
    SELECT caller_prefix, station_id, count(*) AS n
    FROM cdr_raw
    WHERE caller_prefix IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
