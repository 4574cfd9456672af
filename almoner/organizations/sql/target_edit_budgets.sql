-- uses: text_budgets
SELECT target_key, stripped_length, budget, (
    SELECT count(*) FROM build_aliases
    WHERE length(alias_text) BETWEEN length(target_key) - 2 AND length(target_key) + 2
) AS candidates
FROM distinct_targets JOIN text_budgets ON text = target_key
