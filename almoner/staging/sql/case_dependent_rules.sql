-- uses: donors, distinct_targets
SELECT 'org_rules' AS table_name, rule_no, 'misses' AS effect, t.donation_target AS stored_spelling,
    NULL::BIGINT AS entity_id, NULL::BIGINT AS exact_entity_id, donations
FROM org_rules r JOIN distinct_targets t ON target_key = lower(r.donation_target)
WHERE remap_to <> '' AND r.donation_target <> t.donation_target
UNION ALL
SELECT 'remap_emails', rule_no, IF(exact IS NULL, 'misses', 'other_donor'), spelling, loose, exact,
    (SELECT count(*) FROM staged_donations WHERE contact_id = loose)
FROM (
    SELECT rule_no, min(id) AS loose, arg_min(email, id) AS spelling,
        min(id) FILTER (email IN (old_email, preferred_email)) AS exact
    FROM remap_emails JOIN donors ON email_key IN (lower(old_email), lower(preferred_email))
    WHERE old_email IS NOT NULL AND preferred_email IS NOT NULL
    GROUP BY rule_no
)
WHERE loose IS DISTINCT FROM exact
