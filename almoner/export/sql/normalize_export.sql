-- uses: staging_rows
WITH sizes AS (SELECT table_name, count(*) AS n FROM staging_rows GROUP BY ALL),
fills AS (SELECT table_name, column_name, count(fitting) AS filled FROM json_cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(n, 0) AS row_count, coalesce(filled, 0) AS filled
FROM declared_keys
LEFT JOIN sizes USING (table_name)
LEFT JOIN fills USING (table_name, column_name)
UNION ALL
SELECT table_name, 'id', coalesce(n, 0), coalesce(n, 0)
FROM declared_keys LEFT JOIN sizes USING (table_name)
WHERE column_name = 'contact_id'
