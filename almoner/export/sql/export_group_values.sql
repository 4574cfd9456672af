-- uses: json_cells
WITH parts AS (
    SELECT record_no, key_no, value_type, cell,
        split_part(json_key, '__', 1) AS a, split_part(json_key, '__', 2) AS b
    FROM json_cells
    WHERE found_in = 'record' AND contains(json_key, '__')
), named AS (
    SELECT *, IF(a = 'donations', 'donation_info', a) AS table_name,
        IF(b = 'group', 'group_name', b) AS column_name,
        a = 'membershipstatus' AND b IN ('is_member', 'trying_out_giving') AS is_flag
    FROM parts
    QUALIFY key_no = max(key_no) OVER (PARTITION BY record_no, table_name, column_name)
)
SELECT record_no, table_name, column_name, cell
FROM named
QUALIFY bool_or(is_flag OR value_type <> 'null') OVER (PARTITION BY record_no, table_name)
    AND NOT is_flag
