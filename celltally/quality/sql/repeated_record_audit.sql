WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY call_id, caller_prefix, receiver_prefix, duration, service_type, cost, station_id
           ) AS copy_no,
           row_number() OVER (
               PARTITION BY call_id, caller_prefix, receiver_prefix, duration, service_type, cost, station_id, file_name
           ) AS copy_no_in_file
    FROM cdr_raw
)
SELECT station_id, count(*) AS total_records,
       count(*) FILTER (copy_no_in_file > 1) AS repeats_in_file,
       count(*) FILTER (copy_no_in_file = 1) - count(*) FILTER (copy_no = 1) AS repeats_across_files,
       coalesce(sum(cost::DECIMAL(18, 2)) FILTER (copy_no > 1), 0)::DOUBLE AS repeated_revenue,
       count(DISTINCT call_id) FILTER (carriers > 1) AS shared_call_ids
FROM (SELECT *, count(*) FILTER (copy_no = 1) OVER (PARTITION BY station_id, call_id) AS carriers FROM numbered)
GROUP BY ALL
