-- uses: donors
SELECT p.id AS entity_id, outcome AS reason,
    (SELECT count(*) FROM staged_donations WHERE contact_id = p.id) AS donations,
    (SELECT max(created_at) FROM staged_donations WHERE contact_id = p.id) AS last_donation_at,
    count(k.id) AS namesakes, min(k.id) AS namesake_id
FROM staged_people p
JOIN cleanse_people c ON c.id = p.id AND outcome <> 'kept'
LEFT JOIN donors k ON lower(k.first_name) = nullif(lower(p.first_name), '')
    AND lower(k.last_name) = nullif(lower(p.last_name), '')
GROUP BY p.id, outcome
