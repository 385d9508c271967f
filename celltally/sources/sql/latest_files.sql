-- The latest delivery of each name.
SELECT * FROM ($named_deliveries)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) = 1
