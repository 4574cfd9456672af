-- uses: json_cells
SELECT record_no,
    max(fitting) FILTER (column_name = 'entity_id')::BIGINT AS entity_id,
    max(fitting) FILTER (column_name = 'is_member')::BOOLEAN AS is_member,
    max(fitting) FILTER (column_name = 'trying_out_giving')::BOOLEAN AS trying_out_giving
FROM json_cells
WHERE found_in = 'record' AND starts_with(json_key, 'membershipstatus__')
GROUP BY record_no
HAVING bool_or(value_type <> 'null' OR kind = 'flag')
