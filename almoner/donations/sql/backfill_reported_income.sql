-- uses: export_reported_income, export_people, address_owners
WITH firsts AS (FROM export_people QUALIFY record_no = min(record_no) OVER (PARTITION BY id))
SELECT i.record_no, element_no, start_date, end_date, currency, amount, person_id,
    CASE WHEN firsts.id IS NULL THEN 'no_donor' WHEN person_id IS NULL THEN 'no_person'
        ELSE 'linked' END AS outcome
FROM export_reported_income i
LEFT JOIN firsts ON firsts.id = contact_id
LEFT JOIN address_owners ON email_key = lower(email)
