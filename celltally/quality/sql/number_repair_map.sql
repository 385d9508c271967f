WITH numbers AS (
    SELECT number, count(*) AS uses FROM (SELECT unnest([caller_prefix, receiver_prefix]) AS number FROM cdr_raw) GROUP BY 1
),
faulty AS (
    SELECT number AS written_number,
           CASE
               WHEN regexp_full_match(packed, '[0-9]{9}') THEN 'lost_zero'
               WHEN regexp_full_match(packed, '(\+|00)999[0-9]{9}') THEN 'country_code'
               WHEN regexp_full_match(packed, '0[0-9]{9}') THEN 'spaces'
               WHEN regexp_full_match(packed, '０[０-９]{9}') THEN 'full_width'
               WHEN regexp_full_match(packed, '(?s)(sip|tel):0[0-9]{9}([@;].*)?') THEN 'address'
               WHEN regexp_full_match(packed, '(\+|00)[1-9][0-9]{6,14}') AND NOT regexp_matches(packed, '^(\+|00)999')
                   THEN 'foreign'
               ELSE 'unreadable'
           END AS fault,
           CASE
               WHEN fault IN ('foreign', 'unreadable') THEN NULL
               WHEN fault = 'address' THEN substr(packed, 5, 10)
               ELSE '0' || right(translate(packed, '０１２３４５６７８９', '0123456789'), 9)
           END AS repaired_number,
           uses
    FROM (SELECT *, replace(number, ' ', '') AS packed FROM numbers)
    WHERE NOT regexp_full_match(number, '0[0-9]{9}')
)
SELECT faulty.*, coalesce(numbers.uses, 0) AS repaired_uses
FROM faulty LEFT JOIN numbers ON number = repaired_number
