-- uses: donors
SELECT d.id AS entity_id, r.id AS person_id, d.email, r.email AS person_email,
    d.birth_date = r.birth_date AS same_birth_date,
    EXISTS (FROM merge_candidates c WHERE lower(c.email) = email_key AND c.person_id = r.id)
        AS reviewed
FROM donors d
JOIN registry r
    ON lower(r.first_name) = lower(d.first_name) AND lower(r.last_name) = lower(d.last_name)
WHERE d.first_name <> '' AND d.last_name <> ''
    AND email_key NOT IN (SELECT lower(email) FROM addresses)
