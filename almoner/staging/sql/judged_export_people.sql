-- The export's person rows, and whether cleansing keeps each.
-- uses: export_people
SELECT *, email IS NOT NULL
    AND NOT EXISTS (FROM do_not_import b WHERE lower(b.email) = lower(p.email))
    AND NOT contains(lower(concat_ws(' ', first_name, last_name, email)), 'test') AS stays
FROM export_people p
