WITH hours AS (
    SELECT station_id, hour_start, count(*) AS records,
           coalesce(hour_start > lag(hour_start) OVER w + INTERVAL 3 HOUR, true)::INTEGER AS opens
    FROM ($dated_records)
    WHERE grain = 'hourly' AND station_id IS NOT NULL
    GROUP BY station_id, hour_start
    WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)
)
SELECT station_id, min(hour_start) AS spell_start, max(hour_start) + INTERVAL 1 HOUR AS spell_end,
       count(*) AS active_hours, sum(records)::BIGINT AS total_records
FROM (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY hour_start) AS spell FROM hours)
GROUP BY station_id, spell
