-- uses: sheet_cells
SELECT record_no, generate_subscripts(cells, 1)::INTEGER AS field_no, file_name,
    unnest(cells) AS cell
FROM sheet_cells
