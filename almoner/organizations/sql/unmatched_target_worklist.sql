-- uses: fuzzy_target_pairs
SELECT target_key, donation_target, donations,
    (SELECT count(DISTINCT contact_id) FROM staged_donations WHERE lower(target) = target_key)
        AS donors,
    row_number() OVER (ORDER BY donations DESC, target_key) AS priority
FROM distinct_targets
ANTI JOIN fuzzy_target_pairs USING (target_key)
ANTI JOIN org_rules ON lower(org_rules.donation_target) = target_key AND remap_to <> ''
