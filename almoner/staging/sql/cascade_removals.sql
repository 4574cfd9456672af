-- uses: judged_export_people, staging_rows
WITH parents AS (
    SELECT id AS parent_id, bool_or(stays) AS stays FROM judged_export_people GROUP BY id
), fates AS (
    SELECT table_name, record_no, stays
    FROM staging_rows LEFT JOIN parents USING (parent_id) WHERE table_name <> 'person'
    UNION ALL
    SELECT 'person', record_no, stays FROM judged_export_people
)
SELECT table_name, count(record_no) AS rows_before, count(*) FILTER (stays) AS kept,
    count(*) FILTER (NOT stays) AS removed, count(record_no) - count(stays) AS orphaned
FROM (SELECT DISTINCT table_name FROM declared_keys) LEFT JOIN fates USING (table_name)
GROUP BY table_name
