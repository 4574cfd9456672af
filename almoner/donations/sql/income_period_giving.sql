-- uses: export_reported_income, export_donations
SELECT i.record_no, i.element_no, i.contact_id, i.amount AS income, count(d.record_no) AS donations,
    coalesce(sum(d.amount), 0) AS given,
    IF(i.amount > 0, 100 * given::DOUBLE / i.amount::DOUBLE, NULL) AS given_percent
FROM export_reported_income i
LEFT JOIN export_donations d ON d.contact_id = i.contact_id AND d.currency = i.currency
    AND make_timestamp(epoch_us(created_at))::DATE BETWEEN start_date AND end_date
GROUP BY i.record_no, i.element_no, i.contact_id, i.amount
