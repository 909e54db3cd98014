-- Every raw update row with its typed values and the first thing wrong with it.
SELECT *, upper(side) AS level_side,
       CASE WHEN regexp_full_match(price, '\d{1,10}(\.\d{1,8})?') THEN price::DECIMAL(18,8) END AS px_00,
       CASE WHEN regexp_full_match(quantity, '\d{1,10}(\.\d{1,8})?') THEN quantity::DECIMAL(18,8) END AS qx_00,
       CASE WHEN regexp_full_match(ts_p_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\|[A-Z]{3}[+-]\d{4}')
            THEN make_timestamp(epoch_us(try_strptime(ts_p_text[:26] || ts_p_text[31:], '%Y-%m-%d %H:%M:%S.%f%z')))
       END AS ts_p,
       CASE WHEN timestampevent > 0 AND timestampevent < 4000000000000 THEN epoch_ms(timestampevent) END AS ts_e,
       CASE WHEN ticker IS NULL OR side IS NULL OR price IS NULL OR quantity IS NULL OR ts_p_text IS NULL
                 OR lastupdateid IS NULL OR timestampevent IS NULL THEN 'null_value'
            WHEN level_side NOT IN ('BID', 'ASK') THEN 'bad_side'
            WHEN px_00 IS NULL OR qx_00 IS NULL THEN 'bad_amount'
            WHEN ts_p IS NULL OR ts_e IS NULL THEN 'bad_time' END AS defect
FROM l2_updates
