-- Each file with its table and, where it has any, its records and whether they load.
-- uses: sheet_cells
WITH widths (table_name, width) AS (
    VALUES ('do_not_import', 1), ('merge_candidates', 9), ('remap_emails', 2), ('org_rules', 3)
)
SELECT file_name, table_name, record_no, cells,
    coalesce(len(cells) = width AND (table_name <> 'merge_candidates' OR (
        list_bool_and([
            c IS NULL OR (regexp_full_match(c, '[+-]?[0-9]+') AND try_cast(c AS BIGINT) IS NOT NULL)
            FOR c IN [cells[7], cells[9]]
        ])
        AND lower(coalesce(cells[8], 'no'))
            IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '1', '0')
    )), false) AS loads
FROM (SELECT DISTINCT file_name FROM rule_sheets)
LEFT JOIN widths
    ON table_name = regexp_replace(regexp_replace(file_name, '^.*? - ', ''), '\.csv$', '')
LEFT JOIN sheet_cells USING (file_name)
