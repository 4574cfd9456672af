-- uses: near_texts
SELECT record_no, element_no, target_key, first(p.org_id ORDER BY p.distance, p.org_id) AS org_id,
    min(p.distance) AS distance
FROM recurring_targets
LEFT JOIN (FROM near_texts JOIN build_aliases ON alias_text = b) p ON a = target_key
GROUP BY record_no, element_no, target_key
