SELECT shop_id, mac, ts_ms, first_batch AS batch_id, arrival,
  CAST(CASE
    WHEN prev_any IS NULL THEN coalesce(CASE WHEN next_any - ts_ms < 300000 THEN next_any - ts_ms END, 0)
    WHEN next_any IS NULL THEN 0
    WHEN next_any - prev_any >= 300000 THEN
      coalesce(CASE WHEN ts_ms - prev_any < 300000 THEN ts_ms - prev_any END, 0)
      + coalesce(CASE WHEN next_any - ts_ms < 300000 THEN next_any - ts_ms END, 0)
    ELSE 0 END AS BIGINT) AS credit_ms
FROM nb WHERE arrival <> 'on_time'
