SELECT event_date, count(DISTINCT file_name) AS source_files, count(*) AS total_records,
       sum(duration)::BIGINT AS total_duration_sec, sum(cost::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       ceil(count(*) / 2000000)::BIGINT AS data_files
FROM ($dated_records)
GROUP BY ALL
