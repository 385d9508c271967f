SELECT station_id, count(*) AS total_records
FROM cdr
GROUP BY ALL
ORDER BY total_records DESC, station_id NULLS LAST
LIMIT 10
