-- uses: donors
WITH picked AS (
    SELECT rule_no, old_email || preferred_email IS NOT NULL AS complete,
        count(id) AS matches, min(id) AS entity_id
    FROM remap_emails LEFT JOIN donors ON email_key IN (lower(old_email), lower(preferred_email))
    GROUP BY ALL
)
SELECT rule_no, matches, entity_id,
    CASE WHEN NOT complete THEN 'incomplete'
        WHEN matches = 0 THEN 'no_person'
        WHEN rule_no > min(rule_no) OVER (PARTITION BY entity_id, complete) THEN 'mapped_twice'
        ELSE 'ok' END AS verdict
FROM picked
