-- Every raw record, with whether its charge can be checked and whether it fits a tariff.
SELECT *,
       cost IS NOT NULL AND duration IS NOT NULL
           AND EXISTS (SELECT 1 FROM tariffs t WHERE t.service_type = r.service_type) AS checked,
       EXISTS (
           SELECT 1 FROM tariffs t
           WHERE t.service_type = r.service_type
             AND cost >= min_price * if(unit_seconds > 0, duration / unit_seconds, 1) - 0.5
             AND cost <= max_price * if(unit_seconds > 0, duration / unit_seconds, 1) + 0.5
       ) AS fits
FROM cdr_raw r
