-- Each holder with a map from staged column name to fitting text.
-- uses: json_cells
SELECT record_no, found_in, element_no, v
FROM json_holders LEFT JOIN (
    SELECT record_no, found_in, element_no, map(list(column_name), list(fitting)) AS v
    FROM json_cells
    WHERE table_name = 'person' OR (found_in <> 'record' AND kind IS NOT NULL)
    GROUP BY ALL
) USING (record_no, found_in, element_no)
