WITH days AS (
    SELECT station_id, event_date, coalesce(sum(cost::DECIMAL(18, 2)), 0) AS revenue FROM ($dated_records) GROUP BY ALL
),
gaps AS (
    SELECT station_id, event_date + 1 AS first_date, (SELECT max(event_date) FROM days) AS horizon,
           (SELECT min(event_date) - 1 FROM days o WHERE o.station_id = d.station_id AND o.event_date > d.event_date) AS ended,
           (SELECT avg(revenue) FROM days o WHERE o.station_id = d.station_id AND d.event_date - o.event_date BETWEEN 0 AND 27)
               AS usual_daily_revenue
    FROM days d
    WHERE station_id IS NOT NULL
)
SELECT station_id, first_date, coalesce(ended, horizon) AS last_date,
       (last_date - first_date + 1)::INTEGER AS silent_days, ended IS NULL AS ongoing,
       usual_daily_revenue, usual_daily_revenue * silent_days AS lost_revenue,
       station_id IN (SELECT station_id FROM ($dated_records) WHERE station_id = printf('BTS-%03d', file_station)) AS sends_files
FROM gaps
WHERE silent_days > 0
