-- uses: export_people, export_cast_failures, export_key_census
WITH ids AS (SELECT record_no, id FROM export_people WHERE id IS NOT NULL)
SELECT record_no, 'unreadable' AS fault FROM donor_export ANTI JOIN json_objects USING (record_no)
UNION
SELECT record_no, 'unknown_key'
FROM json_cells JOIN export_key_census USING (found_in, json_key) WHERE NOT declared
UNION
SELECT record_no, 'bad_value' FROM export_cast_failures
UNION
SELECT record_no, 'missing_id'
FROM json_objects ANTI JOIN (
    FROM json_cells WHERE column_name = 'id' AND (cell IS NOT NULL OR value_type = 'nested')
) USING (record_no)
UNION
SELECT record_no, 'bad_parent'
FROM staging_rows JOIN ids USING (record_no) WHERE parent_id IS DISTINCT FROM id
UNION
SELECT record_no, 'bad_currency'
FROM json_cells
WHERE table_name IN ('donations', 'reported_income') AND column_name = 'currency'
    AND cell IS NOT NULL AND cell NOT IN (SELECT code FROM code_lists WHERE list_name = 'currency')
UNION
SELECT record_no, 'repeated_id' FROM ids QUALIFY record_no > min(record_no) OVER (PARTITION BY id)
UNION
SELECT record_no, 'repeated_hash'
FROM json_cells
WHERE column_name = 'md5_hash' AND cell IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell ORDER BY record_no, element_no) > 1
