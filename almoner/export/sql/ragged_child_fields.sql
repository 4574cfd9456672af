-- uses: json_cells
WITH arrays AS (
    SELECT record_no, found_in, min(element_no) AS first_no, count(*) AS objects
    FROM json_holders WHERE found_in <> 'record' GROUP BY ALL
), per_array AS (
    SELECT record_no, found_in, json_key, objects, bool_or(element_no = first_no) AS is_column,
        count(*) AS present, count(*) FILTER (value_type <> 'null') AS given
    FROM json_cells JOIN arrays USING (record_no, found_in)
    GROUP BY ALL
)
SELECT found_in AS array_name, json_key, sum(IF(is_column, present, 0))::BIGINT AS carried,
    sum(IF(is_column, objects - present, 0))::BIGINT AS padded,
    sum(IF(is_column, 0, given))::BIGINT AS lost
FROM per_array
GROUP BY ALL
