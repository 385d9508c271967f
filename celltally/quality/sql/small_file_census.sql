SELECT report_month, grain, count(*) AS files, count(*) FILTER (content = '') AS empty_files,
       sum(strlen(content))::BIGINT AS total_bytes, max(strlen(content)) AS max_bytes,
       avg(strlen(content)) AS mean_bytes
FROM ($latest_files)
GROUP BY ALL
