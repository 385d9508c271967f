-- The non-empty lines of the latest files, with their fields and their first defect.
SELECT * EXCLUDE (fields),
       nullif(fields[1], '') AS call_id,
       nullif(fields[2], '') AS caller_prefix,
       nullif(fields[3], '') AS receiver_prefix,
       CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END AS duration,
       nullif(fields[5], '') AS service_type,
       CASE WHEN regexp_full_match(fields[6], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[6] AS DOUBLE) END AS cost,
       nullif(fields[7], '') AS station_id,
       CASE
           WHEN grain = 'invalid' THEN 'file_name'
           WHEN len(fields) <> 7 THEN 'field_count'
           WHEN fields[4] <> '' AND duration IS NULL THEN 'duration'
           WHEN fields[6] <> '' AND cost IS NULL THEN 'cost'
       END AS reason
FROM (
    SELECT *, string_split(line, ',') AS fields
    FROM (
        SELECT * EXCLUDE (content, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r\n|\n|\r') AS lines FROM ($latest_files))
    )
    WHERE line <> ''
)
