-- uses: json_cells
SELECT record_no, element_no, json_key, kind AS expected, raw_text
FROM json_cells
WHERE kind NOT IN ('flag', 'unix_seconds') AND fitting IS NULL
    AND (cell IS NOT NULL OR value_type = 'nested')
