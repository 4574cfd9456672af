-- uses: build_aliases
WITH seen AS (
    SELECT lower(target) AS target_key, min(id) AS first_id, count(*) AS donations,
        arg_min(target, id) AS spelled
    FROM staged_donations WHERE target <> '' GROUP BY ALL
), owners AS (SELECT alias_text AS target_key, min(org_id) AS id FROM build_aliases GROUP BY ALL)
SELECT target_key, first_id, donations, coalesce(name, spelled) AS org_name, id AS live_id,
    coalesce(id, (SELECT greatest(max(id), 0) FROM org_catalog)
        + row_number() OVER (PARTITION BY id ORDER BY first_id)) AS org_id
FROM seen LEFT JOIN owners USING (target_key) LEFT JOIN org_catalog USING (id)
