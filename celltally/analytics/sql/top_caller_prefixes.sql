SELECT left(caller_prefix, 3) AS prefix, count(*) AS total_transactions,
       count(*) FILTER (service_type = 'Call') AS total_calls,
       count(DISTINCT caller_prefix) AS distinct_callers
FROM cdr_raw
WHERE caller_prefix IS NOT NULL
GROUP BY ALL
ORDER BY total_transactions DESC, prefix
LIMIT 10
