-- uses: oldest_organizations, build_aliases
WITH found AS (
    SELECT rule_no,
        (SELECT id FROM oldest_organizations WHERE name_key = lower(remap_to)) AS by_name,
        (SELECT min(org_id) FROM build_aliases WHERE alias_text = lower(remap_to)) AS by_alias
    FROM org_rules WHERE remap_to <> ''
)
SELECT rule_no, id AS org_id, name AS org_name,
    CASE WHEN id IS NULL THEN 'none' WHEN by_name IS NULL THEN 'keyword' ELSE 'name' END AS found_by
FROM found LEFT JOIN org_catalog ON id = coalesce(by_name, by_alias)
