SELECT year, month, max(loaded_at) >= TIMESTAMP '2025-07-01' AS reloaded,
       count(*) FILTER (loaded_at < TIMESTAMP '2025-07-01') AS records_before,
       count(*) AS records_after, sum(cost::DECIMAL(18, 2))::DOUBLE AS revenue_after
FROM ($dated_records)
GROUP BY ALL
