-- The edit budget of every target and alias.
-- uses: distinct_targets, recurring_targets, build_aliases
SELECT text,
    length(replace(replace(text, 'foundation', ''), 'fund', ''))::INTEGER AS stripped_length,
    CASE WHEN stripped_length <= 4 THEN 0 WHEN stripped_length <= 10 THEN 1 ELSE 2 END AS budget
FROM (
    SELECT target_key AS text FROM distinct_targets
    UNION SELECT target_key FROM recurring_targets
    UNION SELECT alias_text FROM build_aliases
)
