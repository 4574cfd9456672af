-- uses: distinct_targets
SELECT target_key, currency, donation_target AS kept_spelling, count(*) AS donations,
    count(*) FILTER (target <> donation_target) AS lost,
    sum(amount) FILTER (target <> donation_target) AS lost_amount
FROM staged_donations JOIN distinct_targets ON target_key = lower(target)
GROUP BY ALL HAVING lost > 0
