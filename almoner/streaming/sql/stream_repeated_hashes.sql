WITH hashed AS (
    SELECT id, md5_hash, row(contact_id, created_at, target, currency, amount) AS content,
        min(id) OVER (PARTITION BY md5_hash) AS first_id
    FROM staged_donations WHERE md5_hash IS NOT NULL
)
SELECT later.id, later.md5_hash, later.first_id,
    later.content IS NOT DISTINCT FROM original.content AS same_content
FROM hashed later JOIN hashed original ON original.id = later.first_id
WHERE later.id > later.first_id
