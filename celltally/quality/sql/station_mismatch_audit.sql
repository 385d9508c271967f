SELECT file_station, station_id, count(*) AS total_records, count(DISTINCT file_name) AS files,
       sum(cost::DECIMAL(18, 2))::DOUBLE AS total_revenue, min(event_date) AS first_date, max(event_date) AS last_date
FROM ($dated_records)
WHERE grain = 'hourly' AND station_id IS DISTINCT FROM printf('BTS-%03d', file_station)
GROUP BY ALL
