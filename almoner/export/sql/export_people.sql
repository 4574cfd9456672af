-- uses: fitted_holders, staging_rows
SELECT record_no, v['id']::BIGINT AS id, v['source'] AS source, v['first_name'] AS first_name,
    v['last_name'] AS last_name, v['prefix_id'] AS prefix_id, v['suffix_id'] AS suffix_id,
    v['job_title'] AS job_title, v['gender_id'] AS gender_id, v['birth_date']::DATE AS birth_date,
    v['email'] AS email, v['street_address'] AS street_address,
    v['supplemental_address_1'] AS supplemental_address_1,
    v['supplemental_address_2'] AS supplemental_address_2,
    v['supplemental_address_3'] AS supplemental_address_3,
    v['city'] AS city, v['postal_code'] AS postal_code, v['phone'] AS phone
FROM fitted_holders
WHERE found_in = 'record'
    AND record_no IN (SELECT record_no FROM staging_rows WHERE table_name = 'person')
