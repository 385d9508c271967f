SELECT caller_prefix, report_month, count(*) AS total_records,
       coalesce(sum(duration) FILTER (service_type = 'Call'), 0)::BIGINT AS call_seconds,
       coalesce(sum(duration) FILTER (service_type = 'Data'), 0)::BIGINT AS data_seconds,
       count(*) FILTER (service_type = 'SMS') AS sms_count,
       sum(if(service_type = 'Call', charge, 0))::DOUBLE AS call_cost,
       sum(if(service_type = 'SMS', charge, 0))::DOUBLE AS sms_cost,
       sum(if(service_type = 'Data', charge, 0))::DOUBLE AS data_cost,
       sum(if(service_type IN ('Call', 'SMS', 'Data'), 0, charge))::DOUBLE AS other_cost,
       sum(charge)::DOUBLE AS total_cost
FROM (SELECT *, coalesce(cost, 0)::DECIMAL(18, 2) AS charge FROM ($dated_records))
WHERE caller_prefix IS NOT NULL
GROUP BY ALL
