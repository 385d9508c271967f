WITH cells(column_name, value, size, sound) AS (
    SELECT 'call_id', call_id, length(call_id)::DOUBLE, regexp_full_match(call_id, '[0-9]{18,}') FROM cdr_raw
    UNION ALL
    SELECT 'caller_prefix', caller_prefix, length(caller_prefix), regexp_full_match(caller_prefix, '0[0-9]{9}')
    FROM cdr_raw
    UNION ALL
    SELECT 'receiver_prefix', receiver_prefix, length(receiver_prefix), regexp_full_match(receiver_prefix, '0[0-9]{9}')
    FROM cdr_raw
    UNION ALL
    SELECT 'duration', duration::VARCHAR, duration, duration = 0 OR duration BETWEEN 5 AND 1800 FROM cdr_raw
    UNION ALL
    SELECT 'service_type', service_type, length(service_type), service_type IN ('Call', 'SMS', 'Data') FROM cdr_raw
    UNION ALL
    SELECT 'cost', cost::DECIMAL(18, 2)::VARCHAR, cost, cost > 0 AND cost = floor(cost) FROM cdr_raw
    UNION ALL
    SELECT 'station_id', station_id, length(station_id), regexp_full_match(station_id, 'BTS-[0-9]{3,}') FROM cdr_raw
)
SELECT column_name, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       min(size) AS min_value, max(size) AS max_value, count(*) FILTER (NOT sound) AS off_format_count
FROM cells
GROUP BY ALL
UNION ALL
SELECT unnest(['call_id', 'caller_prefix', 'receiver_prefix', 'duration', 'service_type', 'cost', 'station_id']),
       0, 0, NULL, NULL, 0
WHERE NOT EXISTS (FROM cdr_raw)
