SELECT caller_prefix, count(*) AS total_transactions
FROM cdr
GROUP BY ALL
ORDER BY total_transactions DESC, caller_prefix NULLS LAST
LIMIT 10
