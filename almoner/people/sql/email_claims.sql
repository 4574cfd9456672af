-- Who each email is said to belong to, by the address book (no rule_no) or a confirmed candidate.
SELECT lower(email) AS email_key, person_id, rule_no
FROM merge_candidates WHERE skip IS NOT TRUE AND email IS NOT NULL AND person_id IS NOT NULL
UNION ALL
SELECT lower(email), person_id, NULL FROM addresses
