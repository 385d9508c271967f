SELECT (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour_of_day,
       count(*) FILTER (service_type = 'Call') AS call_records,
       count(*) FILTER (service_type = 'SMS') AS sms_records,
       count(*) FILTER (service_type = 'Data') AS data_records,
       count(file_name) FILTER (coalesce(service_type, '') NOT IN ('Call', 'SMS', 'Data')) AS other_records,
       coalesce(sum(cost::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue
FROM range(168) AS week(slot)
LEFT JOIN ($dated_records) ON slot = (isodow(event_date) - 1) * 24 + event_hour
GROUP BY slot
