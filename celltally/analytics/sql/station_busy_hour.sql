SELECT station_id, report_month, event_date AS busy_date, event_hour AS busy_hour, count(*) AS calls,
       sum(duration) / 3600 AS erlangs,
       sum(duration) / sum(sum(duration)) OVER (PARTITION BY station_id, report_month) AS month_share
FROM ($dated_records)
WHERE grain = 'hourly' AND service_type = 'Call' AND duration > 0 AND station_id IS NOT NULL
GROUP BY station_id, report_month, event_date, event_hour
QUALIFY row_number() OVER (PARTITION BY station_id, report_month ORDER BY sum(duration) DESC, event_date, event_hour) = 1
