-- uses: donors
WITH picked AS (
    SELECT *, (SELECT min(id) FROM donors WHERE email_key = lower(c.email)) AS entity_id
    FROM merge_candidates c
), checked AS (
    SELECT *, CASE WHEN skip THEN 'skipped' WHEN entity_id IS NULL THEN 'no_donor'
        WHEN NOT EXISTS (FROM registry WHERE id = person_id) THEN 'no_person' END AS obstacle
    FROM picked
)
SELECT rule_no, person_id, entity_id, coalesce(obstacle, IF(
    rule_no = min(rule_no) OVER (PARTITION BY entity_id, obstacle), 'linked', 'already_mapped'
)) AS outcome
FROM checked
