-- The records of the latest files; a date with a daily file ignores its hourly files.
SELECT * FROM ($file_lines)
WHERE reason IS NULL
  AND (grain = 'daily' OR event_date NOT IN (SELECT event_date FROM ($latest_files) WHERE grain = 'daily'))
