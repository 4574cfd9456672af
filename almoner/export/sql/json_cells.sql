-- Every key of every holder: its JSON type, its raw and cleaned text, what it is declared as, and
-- as "fitting" the cleaned text if that fits the declared type.
-- uses: json_holders, declared_keys
WITH entries AS (
    SELECT record_no, found_in, element_no, unnest(json_keys(doc)) AS json_key,
        generate_subscripts(json_keys(doc), 1) AS key_no, unnest(json_extract(doc, '$.*')) AS value
    FROM json_holders
), raw AS (
    SELECT *,
        CASE WHEN value IS NULL OR json_type(value) = 'NULL' THEN 'null'
            WHEN json_type(value) = 'VARCHAR' THEN 'text'
            WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(value) IN ('OBJECT', 'ARRAY') THEN 'nested'
            ELSE 'number' END AS value_type,
        CASE WHEN value_type <> 'nested' THEN json_extract_string(value, '$') END AS raw_text
    FROM entries
), cleaned AS (
    SELECT *, regexp_replace(
        nullif(raw_text, ''), '^[\t-\r\x{85}\x{FEFF}\pZ]+|[\t-\r\x{85}\x{FEFF}\pZ]+$', '', 'g'
    ) AS cell
    FROM raw
)
SELECT *,
    CASE WHEN kind = 'text' THEN cell
        WHEN kind = 'flag' THEN (
            value_type <> 'null' AND value::VARCHAR NOT IN ('false', '0', '0.0', '""')
        )::VARCHAR
        WHEN kind = 'integer' AND regexp_full_match(cell, '[+-]?[0-9]+') THEN
            IF(sql_type = 'INT', try_cast(cell AS INTEGER), try_cast(cell AS BIGINT))::VARCHAR
        WHEN kind IN ('decimal', 'unix_seconds')
            AND (value_type = 'number'
                OR regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
            AND (kind = 'decimal' OR try_cast(cell AS DOUBLE) BETWEEN -62135596800 AND 253402300799)
            THEN try_cast(cell AS DECIMAL(38, 9))::VARCHAR
        WHEN kind = 'date' AND regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN
            try_cast(cell AS DATE)::VARCHAR
        WHEN kind = 'instant' AND regexp_full_match(
            cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
        ) THEN try_cast(cell || IF(length(cell) = 19, 'Z', '') AS TIMESTAMPTZ)::VARCHAR
    END AS fitting
FROM cleaned LEFT JOIN declared_keys USING (found_in, json_key)
