-- uses: distinct_targets
WITH places AS (
    SELECT target_key, id, lower(name) AS phrase, unnest(range(1, length(target_key) + 1)) AS place
    FROM distinct_targets JOIN org_catalog ON contains(target_key, lower(name))
    WHERE length(target_key) >= 20 AND lower(name) NOT IN ('', target_key)
)
SELECT target_key, id AS org_id, min(place)::INTEGER AS starts_at
FROM places
WHERE substr(target_key, place, length(phrase)) = phrase AND NOT regexp_matches(
    substr(' ' || target_key, place, 1) || substr(target_key, place + length(phrase), 1),
    '[\pL\p{Nd}]'
)
GROUP BY ALL
