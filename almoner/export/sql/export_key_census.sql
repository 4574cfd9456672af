-- uses: json_cells
SELECT found_in, json_key,
    kind IS NOT NULL OR (
        found_in = 'record' AND json_key IN ('donations', 'reportedIncome', 'recurringDonations')
    ) AS declared,
    count(*) FILTER (value_type = 'null') AS n_null,
    count(*) FILTER (value_type = 'text') AS n_text,
    count(*) FILTER (value_type = 'number') AS n_number,
    count(*) FILTER (value_type = 'boolean') AS n_boolean,
    count(*) FILTER (value_type = 'nested') AS n_nested,
    min(record_no) AS first_record_no
FROM json_cells
GROUP BY ALL
