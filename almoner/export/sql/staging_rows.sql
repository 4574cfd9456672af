-- One row for each row of the 19 staging tables, with the id of the person that it names.
-- uses: json_cells
SELECT table_name, record_no, element_no,
    max(fitting) FILTER (column_name IN ('id', 'entity_id'))::BIGINT AS parent_id
FROM json_cells
WHERE found_in = 'record' AND kind IS NOT NULL
GROUP BY table_name, record_no, element_no
HAVING bool_or(value_type <> 'null' OR kind = 'flag')
UNION ALL
SELECT d.table_name, record_no, element_no, fitting::BIGINT
FROM json_holders
JOIN (FROM declared_keys WHERE column_name = 'contact_id') d USING (found_in)
LEFT JOIN json_cells USING (record_no, found_in, element_no, json_key)
