-- uses: donors
SELECT email, person_id, NULL::BIGINT AS added_by FROM addresses
UNION ALL
SELECT email, person_id, rule_no
FROM merge_candidates
WHERE skip IS NOT TRUE AND person_id IN (SELECT id FROM registry)
    AND lower(email) IN (SELECT email_key FROM donors EXCEPT SELECT lower(email) FROM addresses)
QUALIFY rule_no = min(rule_no) OVER (PARTITION BY lower(email))
