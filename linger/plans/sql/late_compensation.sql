SELECT shop_id, mac, ts_ms, first_batch AS batch_id, arrival,
  CAST(coalesce(CASE WHEN ts_ms - prev_any <= 300000 THEN ts_ms - prev_any END, 0)
     + coalesce(CASE WHEN next_any - ts_ms <= 300000 THEN next_any - ts_ms END, 0)
     - coalesce(CASE WHEN next_any - prev_any <= 300000 THEN next_any - prev_any END, 0) AS BIGINT) AS credit_ms
FROM nb WHERE arrival <> 'on_time'
