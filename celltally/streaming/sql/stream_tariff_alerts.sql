SELECT call_id, caller_prefix, receiver_prefix, duration, service_type, cost, station_id, file_name
FROM ($judged_charges)
WHERE checked AND NOT fits
