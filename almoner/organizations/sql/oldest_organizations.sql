-- The oldest organization of each name, ignoring case.
SELECT lower(name) AS name_key, id, name, keywords
FROM org_catalog
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY created_at NULLS LAST, id) = 1
