SELECT report_month,
       (row_number() OVER (PARTITION BY report_month ORDER BY count(*) DESC, caller_prefix))::INTEGER AS caller_rank,
       caller_prefix, count(*) AS total_transactions, count(*) FILTER (service_type = 'Call') AS total_calls
FROM ($dated_records)
WHERE caller_prefix IS NOT NULL
GROUP BY report_month, caller_prefix
QUALIFY caller_rank <= 10
