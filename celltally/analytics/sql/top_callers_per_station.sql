SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, caller_prefix))::INTEGER AS caller_rank,
       caller_prefix, count(*) AS total_transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS station_share
FROM cdr_raw
WHERE station_id IS NOT NULL AND caller_prefix IS NOT NULL
GROUP BY station_id, caller_prefix
QUALIFY caller_rank <= 10
