WITH records AS (SELECT * FROM ($dated_records) WHERE station_id IS NOT NULL),
calendar AS (
    SELECT station_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM records
    GROUP BY station_id
),
days AS (
    SELECT station_id, event_date, count(file_name) AS n
    FROM calendar LEFT JOIN records USING (station_id, event_date)
    GROUP BY ALL
),
judged AS (
    SELECT station_id, event_date, n AS total_records,
           list_median([lag(n, 7) OVER w, lag(n, 14) OVER w, lag(n, 21) OVER w, lag(n, 28) OVER w]) AS baseline
    FROM days
    WINDOW w AS (PARTITION BY station_id ORDER BY event_date)
    QUALIFY row_number() OVER w > 28
)
SELECT *, (total_records - baseline) / sqrt(baseline + 1) AS score
FROM judged
WHERE abs(score) > 4
