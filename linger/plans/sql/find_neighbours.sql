SELECT shop_id, mac, ts_ms,
       CASE WHEN ts_ms - prev_any <= 300000 THEN prev_any END AS prev_ts,
       CASE WHEN next_any - ts_ms <= 300000 THEN next_any END AS next_ts
FROM nb
