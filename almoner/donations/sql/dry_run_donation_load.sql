-- uses: checked_donations, donors
SELECT currency,
    CASE WHEN unknown_donor THEN 'unknown_donor' WHEN donors.id IS NULL THEN 'removed_donor'
        WHEN no_target THEN 'no_target' WHEN bad_currency THEN 'bad_currency'
        WHEN repeated_hash THEN 'repeated_hash' ELSE 'loadable' END AS outcome,
    count(*) AS donations, sum(amount) AS total
FROM checked_donations LEFT JOIN donors ON donors.id = contact_id
GROUP BY ALL
