WITH files AS (SELECT * FROM ($named_deliveries) WHERE grain = 'hourly'),
missing AS (
    SELECT file_station, event_date, unnest(range(24))::INTEGER AS hour FROM files
    EXCEPT
    SELECT file_station, event_date, event_hour FROM files
)
SELECT file_station, event_date AS file_date, min(hour) AS first_hour, max(hour) AS last_hour,
       count(*)::INTEGER AS missing_files
FROM (SELECT *, hour - row_number() OVER (PARTITION BY file_station, event_date ORDER BY hour) AS run FROM missing)
GROUP BY file_station, event_date, run
