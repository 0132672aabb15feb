SELECT shop_id, mac, ts_ms, gap_ms,
       CAST(CASE WHEN gap_ms <= 300000 THEN gap_ms ELSE 0 END AS BIGINT) AS credit_ms
FROM gaps
