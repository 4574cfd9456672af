-- Every recurring donation of the export with its cleaned, lowercased target, if that is text.
-- uses: json_cells
SELECT record_no, element_no, nullif(lower(cell), '') AS target_key
FROM json_holders
LEFT JOIN (FROM json_cells WHERE column_name = 'target' AND value_type = 'text')
    USING (record_no, found_in, element_no)
WHERE found_in = 'recurringDonations'
