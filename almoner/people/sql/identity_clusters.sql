-- Nodes are emails, marked 'e', and people, marked 'p'.
-- uses: email_claims
WITH RECURSIVE links (a, b) AS (
    SELECT 'e' || email_key, 'p' || person_id FROM email_claims WHERE email_key <> ''
    UNION ALL
    SELECT 'e' || lower(old_email), 'e' || lower(preferred_email)
    FROM remap_emails WHERE old_email <> '' AND preferred_email <> ''
), both_ways AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
reach (origin, node) AS (
    SELECT a, a FROM both_ways WHERE a[1] = 'e'
    UNION
    SELECT origin, b FROM reach JOIN both_ways ON a = node
)
SELECT origin[2:] AS email_key, min(node)[2:] AS cluster_key,
    count(*) FILTER (node[1] = 'e') AS emails, count(*) FILTER (node[1] = 'p') AS people
FROM reach
GROUP BY origin
