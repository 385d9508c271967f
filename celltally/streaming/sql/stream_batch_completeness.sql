SELECT event_date AS batch_date, event_hour AS batch_hour, count(*) AS deliveries,
       count(DISTINCT file_station) FILTER (arrived_at <= hour_start + INTERVAL 2 HOUR) AS stations_on_time,
       count(DISTINCT file_station) - stations_on_time AS stations_late,
       max(first_arrival) AS completed_at
FROM (SELECT *, min(arrived_at) OVER (PARTITION BY file_station, hour_start) AS first_arrival FROM ($named_deliveries))
WHERE grain = 'hourly'
GROUP BY event_date, event_hour
