WITH held (table_name, column_name, key_value) AS (
    SELECT 'staged_donations', 'md5_hash', md5_hash FROM staged_donations
    UNION ALL SELECT 'org_rules', 'donation_target', donation_target FROM org_rules
    UNION ALL SELECT 'org_catalog', 'name', name FROM org_catalog
    UNION ALL SELECT 'org_catalog', 'organization_slug', organization_slug FROM org_catalog
    UNION ALL SELECT 'do_not_import', 'email', lower(email) FROM do_not_import
    UNION ALL SELECT 'addresses', 'email', lower(email) FROM addresses
)
SELECT *, count(*) AS occurrences FROM held WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
