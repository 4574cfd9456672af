-- uses: email_claims
SELECT email_key, count(DISTINCT person_id) AS people,
    min(person_id) FILTER (rule_no IS NULL) AS owner_id, min(rule_no) AS first_rule_no,
    arg_min(person_id, rule_no) AS first_person_id
FROM email_claims
GROUP BY email_key HAVING people > 1
