-- uses: donors
WITH book AS (SELECT lower(email) AS email_key, person_id FROM addresses)
SELECT email_key, 'staging_only' AS side, count(*) AS occurrences, min(id) AS lowest_id
FROM donors ANTI JOIN book USING (email_key) GROUP BY email_key
UNION ALL
SELECT email_key, 'registry_only', count(*), min(person_id)
FROM book ANTI JOIN donors USING (email_key) GROUP BY email_key
