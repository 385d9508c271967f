WITH spends AS (
    SELECT caller_prefix, coalesce(sum(cost::DECIMAL(18, 2)), 0) AS spend
    FROM ($dated_records)
    WHERE year = '2025' AND caller_prefix IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT spend, 1 + 10 * (row_number() OVER (ORDER BY spend DESC, caller_prefix) - 1) // count(*) OVER () AS tile
    FROM spends
)
SELECT tile::INTEGER AS decile, count(*) AS callers, min(spend)::DOUBLE AS min_spend, max(spend)::DOUBLE AS max_spend,
       sum(spend)::DOUBLE AS total_revenue,
       sum(spend)::DOUBLE / nullif((SELECT sum(spend) FROM spends), 0) AS revenue_share
FROM placed
GROUP BY tile
