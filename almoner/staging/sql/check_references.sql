WITH wanted (table_name, column_name, parent, key_value) AS (
    SELECT 'staged_donations', 'contact_id', 'staged', contact_id::VARCHAR FROM staged_donations
    UNION ALL
    SELECT 'staged_donations', 'currency', 'list currency', currency FROM staged_donations
    UNION ALL
    SELECT 'merge_candidates', 'person_id', 'live', person_id::VARCHAR FROM merge_candidates
    UNION ALL
    SELECT 'merge_candidates', 'force_person_id', 'live', force_person_id::VARCHAR
    FROM merge_candidates
    UNION ALL
    SELECT 'addresses', 'person_id', 'live', person_id::VARCHAR FROM addresses
    UNION ALL
    SELECT 'org_catalog', 'organization_slug', 'list slug', organization_slug FROM org_catalog
), present (parent, key_value) AS (
    SELECT 'staged', id::VARCHAR FROM staged_people
    UNION ALL
    SELECT 'live', id::VARCHAR FROM registry
    UNION ALL
    SELECT 'list ' || list_name, code FROM code_lists
)
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM wanted ANTI JOIN present USING (parent, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
