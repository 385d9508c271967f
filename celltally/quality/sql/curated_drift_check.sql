WITH raw AS (
    SELECT call_id, caller_prefix, receiver_prefix, duration, service_type, cost, station_id, year, month
    FROM ($dated_records)
),
curated AS (FROM cdr WHERE year IS NOT NULL AND month IS NOT NULL),
tagged AS (
    SELECT *, 'raw' AS kind FROM raw
    UNION ALL SELECT *, 'curated' FROM curated
    UNION ALL SELECT *, 'missing' FROM (FROM raw EXCEPT ALL FROM curated)
    UNION ALL SELECT *, 'extra' FROM (FROM curated EXCEPT ALL FROM raw)
)
SELECT year, month, station_id,
       count(*) FILTER (kind = 'raw') AS raw_records,
       count(*) FILTER (kind = 'curated') AS curated_records,
       (sum(cost::DECIMAL(18, 2)) FILTER (kind = 'raw'))::DOUBLE AS raw_revenue,
       (sum(cost::DECIMAL(18, 2)) FILTER (kind = 'curated'))::DOUBLE AS curated_revenue,
       count(*) FILTER (kind = 'missing') AS missing_records,
       count(*) FILTER (kind = 'extra') AS extra_records,
       missing_records + extra_records = 0 AS in_sync
FROM tagged
GROUP BY year, month, station_id
