-- Every delivery with the parts of its name.
SELECT *,
$name_parts
FROM landing_files
