-- uses: checked_donations
WITH blocklist AS (
    SELECT email, email IS NULL OR email <> trim(email, ' ')
        OR row_number() OVER (PARTITION BY lower(email)) > 1 AS refused
    FROM do_not_import
), people AS (
    SELECT id, email IS NULL
        OR lower(email) IN (SELECT lower(email) FROM blocklist WHERE NOT refused)
        OR contains(lower(concat_ws(' ', first_name, last_name, email)), 'test') AS removed
    FROM staged_people
), rule_texts (table_name, texts, other_fault) AS (
    SELECT 'merge_candidates',
        [first_name, last_name, email, person_first_name, person_last_name, person_email], false
    FROM merge_candidates
    UNION ALL
    SELECT 'remap_emails', [old_email, preferred_email], false FROM remap_emails
    UNION ALL
    SELECT 'org_rules', [remap_to, keywords],
        donation_target IS NULL OR rule_no > min(rule_no) OVER (PARTITION BY donation_target)
    FROM org_rules
), fates (table_name, is_refused, is_removed) AS (
    SELECT 'do_not_import', refused, false FROM blocklist
    UNION ALL
    SELECT 'staged_people', false, removed FROM people
    UNION ALL
    SELECT 'staged_donations', unknown_donor OR no_target OR bad_currency OR repeated_hash, removed
    FROM checked_donations LEFT JOIN people ON people.id = contact_id
    UNION ALL
    SELECT table_name,
        other_fault OR len([t FOR t IN texts IF t <> trim(t, ' ')]) > 0, false
    FROM rule_texts
)
SELECT table_name, count(is_refused) AS offered, count(*) FILTER (is_refused) AS refused,
    count(*) FILTER (NOT is_refused AND is_removed) AS removed,
    count(*) FILTER (NOT is_refused AND NOT is_removed) AS staged
FROM unnest([
    'staged_people', 'staged_donations', 'do_not_import', 'merge_candidates', 'remap_emails',
    'org_rules'
]) AS names (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
