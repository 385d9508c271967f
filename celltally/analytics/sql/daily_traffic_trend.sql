WITH records AS ($dated_records),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM records
),
days AS (
    SELECT event_date, count(file_name) AS total_records, coalesce(sum(cost::DECIMAL(18, 2)), 0) AS revenue
    FROM calendar LEFT JOIN records USING (event_date)
    GROUP BY ALL
)
SELECT event_date, total_records, revenue::DOUBLE AS total_revenue,
       avg(total_records) OVER (ORDER BY event_date ROWS 6 PRECEDING) AS mean_records_7d,
       (sum(revenue) OVER (PARTITION BY last_day(event_date) ORDER BY event_date))::DOUBLE AS month_to_date_revenue
FROM days
