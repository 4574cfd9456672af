-- uses: oldest_organizations
WITH taught AS (
    SELECT id, name_key, o.keywords AS known, count(*) AS hits,
        list(IF(length(donation_target) < 20, donation_target, NULL) ORDER BY rule_no DESC)
            AS lessons
    FROM org_rules JOIN oldest_organizations o ON name_key = lower(remap_to)
    GROUP BY ALL
)
SELECT id AS org_id, hits, array_to_string(list_sort(list_concat(
    list_distinct([lower(k) FOR k IN list_concat(known, [name_key], lessons[2:])]), lessons[:1]
)), ',') AS keywords
FROM taught
