SELECT station_id, event_date, event_hour, count(*) AS total_records,
       coalesce(sum(duration) FILTER (service_type = 'Call'), 0)::BIGINT AS call_seconds,
       coalesce(sum(cost::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       count(*) FILTER (loaded_at > hour_start + INTERVAL 2 HOUR) AS late_records
FROM ($dated_records)
WHERE grain = 'hourly'
GROUP BY ALL
