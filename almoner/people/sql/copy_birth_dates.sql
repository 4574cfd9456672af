-- uses: address_owners
WITH linked AS (
    SELECT person_id AS id, count(*) AS n,
        first(birth_date ORDER BY birth_date IS NULL, p.id) AS copied
    FROM staged_people p JOIN address_owners ON email_key = lower(email)
    GROUP BY person_id
)
SELECT id, IF(n IS NULL, r.birth_date, copied) AS birth_date, coalesce(n, 0) AS donors,
    CASE WHEN n IS NULL THEN 'untouched' WHEN copied IS NOT DISTINCT FROM r.birth_date THEN 'same'
        WHEN r.birth_date IS NULL THEN 'filled' WHEN copied IS NULL THEN 'erased'
        ELSE 'replaced' END AS effect
FROM registry r LEFT JOIN linked USING (id)
