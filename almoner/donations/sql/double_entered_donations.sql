-- uses: checked_donations, donors
SELECT email_key AS donor_email, created_at, lower(target) AS target_key, currency, amount,
    count(*) AS entries, min(d.id) AS first_id, max(d.id) AS last_id
FROM checked_donations d JOIN donors ON donors.id = contact_id
WHERE NOT repeated_hash AND NOT no_target
    AND created_at IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING entries > 1
