SELECT report_year, service_type, revenue::DOUBLE AS total_revenue, total_records,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY report_year), 0) AS revenue_share
FROM (
    SELECT year AS report_year, service_type, sum(cost::DECIMAL(18, 2)) AS revenue, count(*) AS total_records
    FROM ($dated_records)
    GROUP BY ALL
)
