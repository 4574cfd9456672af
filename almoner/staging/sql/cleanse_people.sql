SELECT id, email,
    CASE WHEN email IS NULL THEN 'no_email'
        WHEN lower(email) IN (SELECT lower(email) FROM do_not_import) THEN 'blocklisted'
        WHEN contains(lower(concat_ws(' ', first_name, last_name, email)), 'test') THEN 'test_like'
        ELSE 'kept' END AS outcome
FROM staged_people
