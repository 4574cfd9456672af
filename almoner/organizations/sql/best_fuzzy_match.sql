-- uses: fuzzy_target_pairs
SELECT target_key, first(p.org_id ORDER BY p.distance, p.org_id) AS org_id,
    min(p.distance) AS distance, count(DISTINCT p.org_id) AS contenders
FROM distinct_targets LEFT JOIN fuzzy_target_pairs p USING (target_key)
GROUP BY target_key
