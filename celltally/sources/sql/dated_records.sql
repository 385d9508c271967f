-- The raw records whose file name gives a date.
SELECT * FROM (
    SELECT *,
    $name_parts
    FROM cdr_raw
)
WHERE grain <> 'invalid'
