SELECT (4 - bit_count(grouping(year, report_month, station_id, service_type)))::INTEGER AS depth,
       year AS report_year, report_month, station_id, service_type,
       count(*) AS total_records,
       sum(cost::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       count(DISTINCT caller_prefix) AS distinct_callers
FROM ($dated_records)
GROUP BY ROLLUP (year, report_month, station_id, service_type)
HAVING count(*) > 0
