SELECT station_id, service_type, count(*) AS total_records,
       count(*) FILTER (NOT checked) AS unchecked_records,
       count(*) FILTER (checked AND NOT fits) AS violations,
       coalesce(sum(cost::DECIMAL(18, 2)) FILTER (checked AND NOT fits), 0)::DOUBLE AS violation_revenue
FROM ($judged_charges)
GROUP BY ALL
