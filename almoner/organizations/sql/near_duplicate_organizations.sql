-- uses: near_texts
SELECT x.id AS left_id, y.id AS right_id, x.name AS left_name, y.name AS right_name, distance
FROM near_texts JOIN org_catalog x ON lower(x.name) = a JOIN org_catalog y ON lower(y.name) = b
WHERE mutual AND x.id < y.id
