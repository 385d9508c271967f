WITH totals AS (
    SELECT report_month, station_id, sum(cost::DECIMAL(18, 2)) AS revenue, count(*) AS total_records
    FROM ($dated_records)
    GROUP BY ALL
)
SELECT own.report_month, own.station_id, own.revenue::DOUBLE AS total_revenue, own.total_records,
       if(own.revenue IS NULL, NULL, 1 + count(*) FILTER (other.revenue > own.revenue)) AS revenue_rank,
       (sum(other.revenue) FILTER (other.revenue >= own.revenue))::DOUBLE
           / nullif(sum(other.revenue), 0) AS cumulative_share
FROM totals own JOIN totals other USING (report_month)
GROUP BY own.report_month, own.station_id, own.revenue, own.total_records
