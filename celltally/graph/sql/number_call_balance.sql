WITH calls AS ($voice_calls),
ends AS (
    SELECT caller AS phone_number, receiver AS contact, true AS outgoing FROM calls
    UNION ALL
    SELECT receiver, caller, false FROM calls
)
SELECT phone_number, count(*) FILTER (outgoing) AS calls_out, count(*) FILTER (NOT outgoing) AS calls_in,
       count(DISTINCT contact) FILTER (outgoing) AS numbers_called,
       count(DISTINCT contact) FILTER (NOT outgoing) AS numbers_calling,
       numbers_called + numbers_calling - count(DISTINCT contact) AS mutual_contacts
FROM ends
GROUP BY phone_number
