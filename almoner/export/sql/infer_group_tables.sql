-- uses: export_group_values
WITH cells AS (
    SELECT *,
        CASE WHEN cell IN ('true', 'false') THEN cell END AS as_boolean,
        CASE WHEN regexp_full_match(cell, '-?(0|[1-9]\d*)') THEN try_cast(cell AS BIGINT) END
            AS as_integer,
        CASE WHEN regexp_full_match(cell, '-?(0|[1-9]\d{0,28})(\.\d{1,9})?')
            THEN try_cast(cell AS DECIMAL(38, 9)) END AS as_decimal,
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE) END
            AS as_date,
        CASE WHEN regexp_full_match(
            cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
        ) THEN epoch(try_cast(cell || IF(length(cell) = 19, 'Z', '') AS TIMESTAMPTZ))
            ELSE epoch(as_date) END AS as_instant
    FROM export_group_values
), types AS (
    SELECT table_name, column_name,
        CASE count(nullif(cell, '')) WHEN 0 THEN 'text' WHEN count(as_boolean) THEN 'boolean'
            WHEN count(as_integer) THEN 'integer' WHEN count(as_decimal) THEN 'decimal'
            WHEN count(as_date) THEN 'date' WHEN count(as_instant) THEN 'instant' ELSE 'text'
        END AS inferred_type
    FROM cells
    GROUP BY ALL
), typed AS (
    SELECT *, count(DISTINCT record_no) OVER (PARTITION BY table_name) AS row_count,
        CASE inferred_type WHEN 'boolean' THEN as_boolean WHEN 'integer' THEN as_integer::VARCHAR
            WHEN 'decimal' THEN as_decimal::VARCHAR WHEN 'date' THEN as_date::VARCHAR
            WHEN 'instant' THEN as_instant::VARCHAR ELSE cell END AS value
    FROM cells JOIN types USING (table_name, column_name)
)
SELECT table_name, column_name, inferred_type, row_count, count(value) AS filled,
    count(DISTINCT value) AS distinct_values
FROM typed
GROUP BY ALL
