-- uses: build_aliases, distinct_targets
SELECT alias_text, count(*) AS organizations, count(*) FILTER (is_name) AS named,
    min(org_id) AS lowest_id, coalesce(min(donations), 0) AS donations
FROM build_aliases LEFT JOIN distinct_targets ON target_key = alias_text
WHERE alias_text <> ''
GROUP BY alias_text HAVING count(*) > 1
