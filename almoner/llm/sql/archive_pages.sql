-- Of equal payloads of at least 100 bytes, all but that of the least page are revisits.
SELECT page_id, payload_bytes, payload_digest,
    IF(first_id < page_id, 'revisit', 'response') AS record_type,
    IF(first_id < page_id, first_id, NULL) AS refers_to
FROM (
    SELECT *, IF(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), NULL)
        AS first_id
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    )
)
