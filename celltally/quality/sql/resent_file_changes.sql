WITH resends AS (
    SELECT delivery_id, file_name, lag(delivery_id) OVER w AS previous_delivery_id,
           content = lag(content) OVER w AS identical
    FROM landing_files
    WINDOW w AS (PARTITION BY file_name ORDER BY arrived_at, delivery_id)
    QUALIFY previous_delivery_id IS NOT NULL
),
lines AS (SELECT delivery_id AS id, unnest(regexp_extract_all(content, '[^\r\n]+')) AS line FROM landing_files),
newer AS (SELECT delivery_id, line FROM resends JOIN lines ON id = delivery_id),
older AS (SELECT delivery_id, line FROM resends JOIN lines ON id = previous_delivery_id),
added AS (FROM newer EXCEPT ALL FROM older),
removed AS (FROM older EXCEPT ALL FROM newer)
SELECT *,
       (SELECT count(*) FROM added WHERE added.delivery_id = resends.delivery_id) AS lines_added,
       (SELECT count(*) FROM removed WHERE removed.delivery_id = resends.delivery_id) AS lines_removed
FROM resends
