WITH counts (table_name, column_name, row_count, filled) AS (
    SELECT 'staged_people', 'id', count(*), count(id) FROM staged_people
    UNION ALL
    SELECT 'staged_people', 'email', count(*), count(email) FROM staged_people
    UNION ALL
    SELECT 'staged_donations', 'contact_id', count(*), count(contact_id) FROM staged_donations
    UNION ALL
    SELECT 'staged_donations', 'target', count(*), count(target) FROM staged_donations
    UNION ALL
    SELECT 'do_not_import', 'email', count(*), count(email) FROM do_not_import
    UNION ALL
    SELECT 'merge_candidates', 'skip', count(*), count(skip) FROM merge_candidates
    UNION ALL
    SELECT 'org_rules', 'donation_target', count(*), count(donation_target) FROM org_rules
    UNION ALL
    SELECT 'org_catalog', 'name', count(*), count(name) FROM org_catalog
)
SELECT table_name, column_name, row_count, row_count - filled AS missing, missing = 0 AS passed
FROM counts
