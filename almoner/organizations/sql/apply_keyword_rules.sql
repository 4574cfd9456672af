-- uses: keyworded_catalog
SELECT name, live_id, rules, keywords FROM keyworded_catalog
