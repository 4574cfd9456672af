-- The export records that are JSON objects.
SELECT record_no, file_name, doc
FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS doc FROM donor_export)
WHERE json_type(doc) = 'OBJECT'
