SELECT DISTINCT id AS org_id, lower(spelled) AS alias_text, lower(spelled) = lower(name) AS is_name
FROM (SELECT id, name, unnest(list_concat([name], keywords)) AS spelled FROM org_catalog)
WHERE spelled IS NOT NULL
