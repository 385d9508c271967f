SELECT event_date, service_type, count(*) AS total_records, fsum(cost) AS total_revenue
FROM ($standing_records)
GROUP BY ALL
