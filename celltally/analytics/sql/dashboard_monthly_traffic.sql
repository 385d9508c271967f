SELECT report_month, service_type,
       count(*) AS total_records,
       round(sum(if(service_type = 'Call', duration, 0)) / 60, 2) AS total_call_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY report_month) AS record_share
FROM ($dated_records)
GROUP BY report_month, service_type
