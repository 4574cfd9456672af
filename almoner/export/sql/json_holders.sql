-- Every object whose keys count: records (element_no 0) and the object elements of their arrays.
-- uses: json_objects
SELECT record_no, 'record' AS found_in, 0 AS element_no, doc FROM json_objects
UNION ALL
SELECT record_no, found_in, element_no::INTEGER, element
FROM (
    SELECT record_no, found_in, unnest(items) AS element,
        generate_subscripts(items, 1) AS element_no
    FROM (
        SELECT record_no, found_in, json_extract(json_extract(doc, found_in), '$[*]') AS items
        FROM (
            SELECT *, unnest(['donations', 'reportedIncome', 'recurringDonations']) AS found_in
            FROM json_objects
        )
    )
)
WHERE json_type(element) = 'OBJECT'
