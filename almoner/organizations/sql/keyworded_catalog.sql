-- The catalog after the keyword rules, with the rules that reached each organization.
-- uses: oldest_organizations
WITH additions AS (
    SELECT lower(wanted) AS name_key, arg_min(wanted, rule_no) AS spelled, count(*) AS n,
        max(rule_no) AS last_rule_no,
        flatten(list(IF(keywords = '', [], split(keywords, ',')))) AS added
    FROM (SELECT *, coalesce(remap_to, donation_target) AS wanted FROM org_rules)
    WHERE keywords IS NOT NULL AND wanted <> ''
    GROUP BY ALL
)
SELECT coalesce(c.name, spelled) AS name, c.id AS live_id, coalesce(n, 0) AS rules, last_rule_no,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(c.keywords, added))), ','), '')
        AS keywords
FROM additions
LEFT JOIN oldest_organizations o USING (name_key)
FULL JOIN org_catalog c ON c.id = o.id
