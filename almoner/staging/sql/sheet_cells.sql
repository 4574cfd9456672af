-- Each sheet record after its header, with its cells; null cells if a quote is left open.
WITH body AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM rule_sheets
    QUALIFY record_no > min(record_no) OVER (PARTITION BY file_name) AND csv_text <> ''
)
SELECT record_no, file_name,
    CASE WHEN array_to_string(fields, ',') = csv_text THEN [
        IF(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN fields
    ] END AS cells
FROM body
