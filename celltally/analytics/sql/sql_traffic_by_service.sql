SELECT service_type, count(*) AS total_records,
       CASE WHEN service_type = 'Call' THEN round(sum(duration) / 60, 2) ELSE 0 END AS total_call_minutes
FROM cdr
WHERE year = '2025' AND month = '01'
GROUP BY service_type
ORDER BY total_records DESC, service_type NULLS LAST
