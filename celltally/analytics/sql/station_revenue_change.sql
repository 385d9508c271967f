WITH records AS ($dated_records),
calendar AS (
    SELECT station_id,
           strftime(unnest(generate_series(
               date_trunc('month', min(event_date)), (SELECT max(event_date) FROM records), INTERVAL 1 MONTH
           )), '%Y-%m') AS report_month
    FROM records
    WHERE station_id IS NOT NULL
    GROUP BY station_id
),
months AS (
    SELECT station_id, report_month, coalesce(sum(cost::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue
    FROM calendar LEFT JOIN records USING (station_id, report_month)
    GROUP BY ALL
)
SELECT *, lag(total_revenue) OVER (PARTITION BY station_id ORDER BY report_month) AS previous_revenue,
       if(previous_revenue > 0, total_revenue / previous_revenue, NULL) AS growth_factor
FROM months
