-- Every ordered pair of targets or aliases within the first one's budget. DuckDB measures edits in
-- bytes, so a pair beyond ASCII is first respelled with one byte for each of its characters.
-- uses: text_budgets
WITH banded AS (
    SELECT x.text AS a, y.text AS b, x.budget AS a_budget, y.budget AS b_budget, a || b AS letters
    FROM (SELECT *, length(text) + unnest(range(-budget, budget + 1)) AS size FROM text_budgets) x
    JOIN text_budgets y ON length(y.text) = x.size
), measured AS (
    SELECT *, CASE WHEN strlen(letters) = length(letters) THEN levenshtein(a, b)
        WHEN length(translate(a, b, '')) <= a_budget THEN levenshtein(
            array_to_string([chr(33 + instr(letters, c)::INTEGER % 94) FOR c IN split(a, '')], ''),
            array_to_string([chr(33 + instr(letters, c)::INTEGER % 94) FOR c IN split(b, '')], '')
        ) END::INTEGER AS distance
    FROM banded
)
SELECT a, b, distance, distance <= b_budget AS mutual FROM measured WHERE distance <= a_budget
