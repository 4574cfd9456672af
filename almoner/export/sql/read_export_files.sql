-- uses: json_objects
SELECT file_name, count(doc) AS records, count(*) - count(doc) AS unreadable,
    count(*) FILTER (json_type(doc, '$.email') = 'VARCHAR' AND (doc ->> 'email') <> '')
        AS with_email,
    sum(coalesce(json_array_length(doc, '$.donations'), 0))::BIGINT AS donations,
    sum(coalesce(json_array_length(doc, '$.reportedIncome'), 0))::BIGINT AS incomes,
    sum(coalesce(json_array_length(doc, '$.recurringDonations'), 0))::BIGINT AS recurrences
FROM donor_export LEFT JOIN json_objects USING (record_no, file_name)
GROUP BY file_name
