-- Each donation with the constraints that it breaks.
SELECT *,
    NOT EXISTS (FROM staged_people p WHERE p.id = contact_id) AS unknown_donor,
    coalesce(target, '') = '' AS no_target,
    currency IS NOT NULL
        AND currency NOT IN (SELECT code FROM code_lists WHERE list_name = 'currency')
        AS bad_currency,
    md5_hash IS NOT NULL AND id > min(id) OVER (PARTITION BY md5_hash) AS repeated_hash
FROM staged_donations
