SELECT station_id, sum(cost::DECIMAL(18, 2))::DOUBLE AS total_revenue, count(*) AS total_records
FROM cdr
WHERE year = '2025' AND month = '01'
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, station_id NULLS LAST
