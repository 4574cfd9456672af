SELECT make_timestamp(epoch_us(created_at))::DATE AS donation_date, currency,
    count(*) AS donations, sum(amount) AS total
FROM staged_donations
GROUP BY ALL
