WITH files AS (SELECT * FROM ($named_deliveries) WHERE grain = 'hourly'),
batches AS (SELECT event_date, unnest(range(24))::INTEGER AS event_hour FROM (SELECT DISTINCT event_date FROM files))
SELECT *, stations_expected - stations_present AS stations_missing, stations_present / stations_expected AS completeness
FROM (
    SELECT event_date AS batch_date, event_hour AS batch_hour, count(DISTINCT file_station) AS stations_present,
           (SELECT count(DISTINCT file_station) FROM files) AS stations_expected
    FROM batches LEFT JOIN files USING (event_date, event_hour)
    GROUP BY event_date, event_hour
)
