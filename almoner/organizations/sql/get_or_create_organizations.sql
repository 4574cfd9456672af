-- uses: distinct_targets
WITH found AS (
    SELECT target_key, donation_target AS org_name,
        (SELECT min(id) FROM org_catalog WHERE name = donation_target) AS live_id
    FROM distinct_targets
)
SELECT *, coalesce(live_id, (SELECT greatest(max(id), 0) FROM org_catalog)
    + row_number() OVER (PARTITION BY live_id ORDER BY target_key)) AS org_id
FROM found
