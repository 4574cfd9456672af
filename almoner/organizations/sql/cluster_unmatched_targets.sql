-- uses: fuzzy_target_pairs
WITH RECURSIVE unmatched AS (FROM distinct_targets ANTI JOIN fuzzy_target_pairs USING (target_key)),
reach (origin, member, used) AS (
    SELECT target_key, target_key, donations FROM unmatched
    UNION
    SELECT origin, b, donations
    FROM reach JOIN near_texts ON a = member AND mutual JOIN unmatched ON target_key = b
)
SELECT origin AS target_key, first(member ORDER BY used DESC, member) AS cluster_key,
    count(*) AS members, sum(used)::BIGINT AS donations
FROM reach
GROUP BY origin
