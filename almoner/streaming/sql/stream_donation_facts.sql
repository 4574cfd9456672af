-- uses: donors, address_owners, best_fuzzy_match
SELECT d.id, person_id, org_id AS organization_id, currency AS currency_code, amount,
    make_timestamp(epoch_us(created_at))::DATE AS donation_date
FROM staged_donations d
JOIN donors ON donors.id = contact_id
JOIN address_owners USING (email_key)
JOIN best_fuzzy_match ON target_key = lower(target)
WHERE org_id IS NOT NULL
