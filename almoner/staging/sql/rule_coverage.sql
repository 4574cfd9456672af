WITH emails AS (SELECT lower(email) FROM staged_people),
targets AS (SELECT lower(target) FROM staged_donations),
rules (pass_name, counted, is_active, met) AS (
    SELECT 'blocklist', 1, email IS NOT NULL, lower(email) IN (FROM emails) FROM do_not_import
    UNION ALL
    SELECT 'email_remap', 1, old_email || preferred_email IS NOT NULL,
        lower(old_email) IN (FROM emails) OR lower(preferred_email) IN (FROM emails)
    FROM remap_emails
    UNION ALL
    SELECT 'merge', 1, skip IS NOT TRUE, lower(email) IN (FROM emails) FROM merge_candidates
    UNION ALL
    SELECT 'keyword', 1, keywords IS NOT NULL, lower(donation_target) IN (FROM targets)
    FROM org_rules
    UNION ALL
    SELECT 'org_remap', 1, remap_to <> '', lower(donation_target) IN (FROM targets)
    FROM org_rules
)
SELECT pass_name, count(counted) AS row_count, count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_active AND met) AS matched
FROM unnest(['blocklist', 'email_remap', 'merge', 'keyword', 'org_remap']) AS passes (pass_name)
LEFT JOIN rules USING (pass_name)
GROUP BY pass_name
