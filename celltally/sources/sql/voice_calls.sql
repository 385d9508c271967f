-- The calls between two different numbers.
SELECT caller_prefix AS caller, receiver_prefix AS receiver
FROM cdr_raw
WHERE service_type = 'Call' AND caller_prefix <> receiver_prefix
