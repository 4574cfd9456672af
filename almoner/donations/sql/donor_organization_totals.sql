-- uses: donors, best_fuzzy_match
SELECT email_key AS donor_email, coalesce(lower(c.name), target_key) AS recipient, currency,
    count(*) AS donations, sum(amount) AS total
FROM staged_donations
JOIN donors ON donors.id = contact_id
JOIN best_fuzzy_match ON target_key = lower(target)
LEFT JOIN org_catalog c ON c.id = org_id
GROUP BY ALL
