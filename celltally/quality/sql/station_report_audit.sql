WITH stored AS (
    SELECT report_month, station_id, count(*) AS copies,
           sum(total_records)::BIGINT AS records, sum(total_revenue::DECIMAL(18, 2)) AS revenue
    FROM station_reports GROUP BY ALL
),
actual AS (
    SELECT report_month, station_id, count(*) AS records, sum(cost::DECIMAL(18, 2)) AS revenue
    FROM ($dated_records) GROUP BY ALL
)
SELECT coalesce(s.report_month, a.report_month) AS report_month, coalesce(s.station_id, a.station_id) AS station_id,
       coalesce(copies, 0) AS stored_rows, s.records AS stored_records, a.records AS actual_records,
       s.revenue::DOUBLE AS stored_revenue, a.revenue::DOUBLE AS actual_revenue,
       CASE
           WHEN copies IS NULL THEN 'missing'
           WHEN copies > 1 THEN 'repeated'
           WHEN NOT EXISTS (FROM actual WHERE actual.report_month = s.report_month) THEN 'unverifiable'
           WHEN a.records IS NULL THEN 'orphan'
           WHEN s.records IS DISTINCT FROM a.records OR s.revenue IS DISTINCT FROM a.revenue THEN 'wrong'
           ELSE 'right'
       END AS verdict
FROM stored s
FULL JOIN actual a ON s.report_month = a.report_month AND s.station_id IS NOT DISTINCT FROM a.station_id
