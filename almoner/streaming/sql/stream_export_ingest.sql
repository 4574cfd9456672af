-- uses: export_people, export_donations
WITH judged AS (
    SELECT record_no, id AS entity_id,
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN id IS NULL THEN 'no_id'
            WHEN record_no > min(record_no) OVER (PARTITION BY id) THEN 'repeated'
            ELSE 'staged' END AS outcome
    FROM donor_export
    LEFT JOIN json_objects USING (record_no)
    LEFT JOIN export_people USING (record_no)
)
SELECT judged.*, count(element_no) FILTER (outcome = 'staged') AS donations
FROM judged LEFT JOIN export_donations USING (record_no)
GROUP BY ALL
