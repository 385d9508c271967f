WITH arrivals AS (
    SELECT report_month, greatest(loaded_at::DATE - last_day(event_date), 0)::INTEGER AS days_after,
           count(*) AS arrived_records, sum(cost::DECIMAL(18, 2)) AS revenue
    FROM ($dated_records)
    GROUP BY ALL
)
SELECT report_month, days_after, arrived_records,
       (sum(arrived_records) OVER so_far)::BIGINT AS known_records,
       coalesce(sum(revenue) OVER so_far, 0)::DOUBLE AS known_revenue,
       known_records / sum(arrived_records) OVER (PARTITION BY report_month) AS known_share
FROM arrivals
WINDOW so_far AS (PARTITION BY report_month ORDER BY days_after)
