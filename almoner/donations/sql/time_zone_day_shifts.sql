WITH dated AS (
    SELECT *, timezone('UTC', created_at)::DATE AS utc_day,
        timezone(time_zone, created_at)::DATE AS local_day
    FROM (
        SELECT *, unnest(['America/Los_Angeles', 'Europe/London', 'Australia/Sydney']) AS time_zone
        FROM staged_donations WHERE created_at IS NOT NULL
    )
)
SELECT time_zone, year(utc_day)::INTEGER AS utc_year, currency, count(*) AS donations,
    count(*) FILTER (local_day <> utc_day) AS other_day,
    count(*) FILTER (year(local_day) <> year(utc_day)) AS other_year,
    sum(amount) FILTER (year(local_day) <> year(utc_day)) AS other_year_total
FROM dated
GROUP BY ALL
