SELECT *, total_records / sum(total_records) OVER (PARTITION BY from_prefix) AS outgoing_share
FROM (
    SELECT left(caller_prefix, 3) AS from_prefix, left(receiver_prefix, 3) AS to_prefix,
           count(*) AS total_records,
           coalesce(sum(duration) FILTER (service_type = 'Call'), 0)::BIGINT AS call_seconds,
           coalesce(sum(cost::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue
    FROM cdr_raw
    WHERE caller_prefix IS NOT NULL AND receiver_prefix IS NOT NULL
    GROUP BY ALL
)
