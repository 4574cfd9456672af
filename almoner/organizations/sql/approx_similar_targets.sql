-- uses: distinct_targets
WITH texts AS (
    SELECT target_key AS text, NULL AS org_id FROM distinct_targets
    UNION ALL
    SELECT lower(name), id FROM org_catalog
), trigrams AS (
    SELECT text, org_id, len(runs) AS size, unnest(runs) AS trigram
    FROM (
        SELECT *, list_distinct([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS runs
        FROM texts
    )
)
SELECT t.text AS target_key, n.org_id, count(*) / (t.size + n.size - count(*)) AS similarity
FROM trigrams t JOIN trigrams n USING (trigram)
WHERE t.org_id IS NULL AND n.org_id IS NOT NULL AND t.text <> n.text
GROUP BY t.text, t.size, n.org_id, n.size HAVING similarity >= 0.75
