SELECT file_name, grain, file_station, event_date AS file_date, event_hour AS file_hour, year, month,
       count(*) AS record_count
FROM (
    SELECT file_name,
    $name_parts
    FROM cdr_raw
)
GROUP BY ALL
