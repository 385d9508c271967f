SELECT file_station, count(*) AS hours_delivered,
       count(*) FILTER (delay < 0) AS early_files, count(*) FILTER (delay > 3600) AS late_files,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_sec, max(delay) AS max_delay_sec
FROM (
    SELECT file_station, floor((epoch_us(min(arrived_at)) - epoch_us(hour_start)) / 1000000)::BIGINT - 3600 AS delay
    FROM ($named_deliveries)
    WHERE grain = 'hourly'
    GROUP BY file_station, hour_start
)
GROUP BY file_station
