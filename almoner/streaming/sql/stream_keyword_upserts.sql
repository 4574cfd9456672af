-- uses: keyworded_catalog
SELECT name, live_id, last_rule_no, keywords FROM keyworded_catalog WHERE rules > 0
