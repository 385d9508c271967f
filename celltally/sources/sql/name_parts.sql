-- The parts of file_name, as select-list items; all but grain are null for an invalid name.
regexp_extract(
    file_name, '\ATelecom-(?:([0-9]{1,9})-([0-9]{8})-([0-9]{2})|ALL-([0-9]{8}))\.csv\z',
    ['station', 'hourly_date', 'hour', 'daily_date']
) AS parts,
CAST(try_strptime(parts['hourly_date'] || parts['daily_date'], '%Y%m%d') AS DATE) AS named_date,
CASE
    WHEN named_date IS NULL OR named_date < DATE '1900-01-01' OR parts['hour'] > '23' THEN 'invalid'
    WHEN parts['daily_date'] <> '' THEN 'daily'
    ELSE 'hourly'
END AS grain,
CASE WHEN grain <> 'invalid' THEN named_date END AS event_date,
CASE WHEN grain = 'hourly' THEN TRY_CAST(parts['hour'] AS INTEGER) END AS event_hour,
CASE WHEN grain = 'hourly' THEN TRY_CAST(parts['station'] AS INTEGER) END AS file_station,
strftime(event_date, '%Y') AS year,
strftime(event_date, '%m') AS month,
strftime(event_date, '%Y-%m') AS report_month,
event_date + to_hours(event_hour) AS hour_start
