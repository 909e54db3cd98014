-- One row per level of each ticker's oldest snapshot.
SELECT *, ts_p AS ts_e
FROM (SELECT * FROM prepare_snapshot QUALIFY lastupdateid = min(lastupdateid) OVER (PARTITION BY ticker))
QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY ts_p, qx_00, price, quantity) = 1
