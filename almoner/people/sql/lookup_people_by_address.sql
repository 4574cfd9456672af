WITH owners AS (
    SELECT lower(email) AS email_key, min(person_id) AS person_id
    FROM addresses WHERE person_id IN (SELECT id FROM registry) GROUP BY ALL
)
SELECT p.id AS entity_id, person_id, r.email AS primary_email,
    CASE WHEN person_id IS NULL THEN 'none'
        WHEN lower(r.email) = email_key THEN 'primary' ELSE 'secondary' END AS found_by
FROM staged_people p
LEFT JOIN owners ON email_key = lower(p.email)
LEFT JOIN registry r ON r.id = person_id
WHERE p.email IS NOT NULL
