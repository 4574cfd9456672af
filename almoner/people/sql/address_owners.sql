-- The lowest owner of each email on file, ignoring case.
SELECT lower(email) AS email_key, min(person_id) AS person_id FROM addresses GROUP BY ALL
