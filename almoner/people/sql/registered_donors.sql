-- Each donor with the owner of their email, or else the donor who registers it and the new id.
-- uses: donors, address_owners
WITH found AS (
    SELECT id AS entity_id, email_key, person_id AS registry_id,
        IF(person_id IS NULL, min(id) OVER (PARTITION BY email_key), NULL) AS registered_by
    FROM donors LEFT JOIN address_owners USING (email_key)
), used AS (SELECT id FROM registry UNION SELECT person_id FROM addresses UNION SELECT 0)
SELECT *, registered_by IS NOT DISTINCT FROM entity_id AS new_registration, coalesce(
    registry_id, (SELECT max(id) FROM used) + dense_rank() OVER (ORDER BY registered_by NULLS LAST)
) AS person_id
FROM found
