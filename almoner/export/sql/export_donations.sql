-- uses: fitted_holders
SELECT record_no, element_no, v['md5_hash'] AS md5_hash, v['contact_id']::BIGINT AS contact_id,
    v['created_at']::TIMESTAMPTZ AS created_at, v['target'] AS target, v['currency'] AS currency,
    v['amount']::DECIMAL(38, 9) AS amount
FROM fitted_holders
WHERE found_in = 'donations'
