-- uses: donors
SELECT email_key, count(*) AS donors, min(id) AS first_id,
    count(DISTINCT lower(last_name)) FILTER (last_name <> '') AS last_names,
    count(DISTINCT birth_date) AS birth_dates, greatest(last_names, birth_dates) > 1 AS conflicting
FROM donors
GROUP BY email_key HAVING count(*) > 1
