WITH RECURSIVE pointers AS (
    SELECT lower(old_email) AS email_key, arg_max(lower(preferred_email), rule_no) AS onward
    FROM remap_emails WHERE old_email || preferred_email IS NOT NULL GROUP BY ALL
), walks (origin, path) AS (
    SELECT email_key, [email_key] FROM pointers
    UNION ALL
    SELECT origin, list_append(path, onward)
    FROM walks JOIN pointers ON email_key = path[-1] WHERE NOT list_contains(path, onward)
), ended AS (
    FROM walks WHERE path[-1] NOT IN (SELECT email_key FROM pointers WHERE email_key <> onward)
)
SELECT email_key, path[-1] AS final_email, (len(path) - 1)::INTEGER AS hops, path IS NULL AS cyclic
FROM pointers LEFT JOIN ended ON origin = email_key
