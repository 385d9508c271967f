SELECT station_id, service_type, count(*) AS fitted_records, any_value(rate) AS rate_per_minute,
       sum((rate * minutes) ** 2) / nullif(sum(cost ** 2), 0) AS explained_share
FROM (
    SELECT *, duration / 60 AS minutes, sum(minutes * cost) OVER w / sum(minutes ** 2) OVER w AS rate
    FROM cdr_raw
    WHERE service_type IN ('Call', 'Data') AND duration BETWEEN 5 AND 1800 AND cost IS NOT NULL
    WINDOW w AS (PARTITION BY station_id, service_type)
)
GROUP BY ALL
