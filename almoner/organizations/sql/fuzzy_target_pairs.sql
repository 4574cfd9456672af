-- uses: near_texts
SELECT target_key, org_id, alias_text, distance
FROM near_texts JOIN distinct_targets ON target_key = a JOIN build_aliases ON alias_text = b
