WITH rules AS (
    SELECT 'do_not_import' AS table_name, email FROM do_not_import
    UNION ALL BY NAME
    SELECT 'merge_candidates' AS table_name, COLUMNS('name|email') FROM merge_candidates
    UNION ALL BY NAME
    SELECT 'remap_emails' AS table_name, old_email, preferred_email FROM remap_emails
    UNION ALL BY NAME
    SELECT 'org_rules' AS table_name, remap_to, keywords FROM org_rules
), texts AS (UNPIVOT rules ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE bad_text)
SELECT table_name, column_name, bad_text, 'edge_space' AS fault, count(*) AS occurrences
FROM texts WHERE bad_text LIKE ' %' OR bad_text LIKE '% '
GROUP BY ALL
UNION ALL
SELECT 'org_catalog', 'name', name, 'empty', count(*) FROM org_catalog WHERE name = '' GROUP BY name
