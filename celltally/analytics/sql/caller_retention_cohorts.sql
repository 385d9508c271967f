WITH records AS ($dated_records),
members AS (
    SELECT caller_prefix, min(report_month) AS cohort_month, count(*) OVER (PARTITION BY min(report_month)) AS cohort_size
    FROM records
    WHERE caller_prefix IS NOT NULL
    GROUP BY caller_prefix
)
SELECT cohort_month, report_month,
       date_diff('month', (cohort_month || '-01')::DATE, (report_month || '-01')::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT caller_prefix) AS active_callers, active_callers / cohort_size AS retention,
       sum(cost::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM records JOIN members USING (caller_prefix)
GROUP BY cohort_month, report_month, cohort_size
