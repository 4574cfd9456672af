-- uses: fitted_holders
SELECT record_no, element_no, v['contact_id']::BIGINT AS contact_id,
    v['start_timestamp']::TIMESTAMPTZ AS start_timestamp,
    make_timestamptz((v['end_timestamp']::DECIMAL(24, 3) * 1000000)::BIGINT) AS end_timestamp,
    v['frequency_unit'] AS frequency_unit, v['frequency']::INTEGER AS frequency,
    v['target'] AS target, v['currency'] AS currency, v['amount'] AS amount
FROM fitted_holders
WHERE found_in = 'recurringDonations'
