SELECT lower(target) AS target_key, min(target) AS donation_target,
    count(DISTINCT target) AS spellings, count(*) AS donations
FROM staged_donations WHERE target <> ''
GROUP BY ALL
