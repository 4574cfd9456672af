-- uses: routed_sheet_records
SELECT file_name, table_name, count(record_no) FILTER (loads) AS loaded,
    count(record_no) FILTER (NOT loads) AS rejected
FROM routed_sheet_records
GROUP BY ALL
