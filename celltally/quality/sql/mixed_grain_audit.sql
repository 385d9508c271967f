WITH days AS (
    SELECT event_date, count(*) FILTER (grain = 'hourly') AS hourly_files, bool_or(grain = 'daily') AS has_daily_file
    FROM ($latest_files)
    WHERE grain <> 'invalid'
    GROUP BY ALL
),
texts AS (
    SELECT event_date, line, count(*) FILTER (grain = 'daily') AS d, count(*) FILTER (grain = 'hourly') AS h
    FROM ($file_lines)
    GROUP BY ALL
)
SELECT event_date AS file_date, hourly_files, has_daily_file,
       coalesce(sum(least(d, h)), 0)::BIGINT AS shared_lines,
       sum(greatest(d - h, 0))::BIGINT AS only_daily,
       sum(greatest(h - d, 0))::BIGINT AS only_hourly
FROM days LEFT JOIN texts USING (event_date)
GROUP BY ALL
