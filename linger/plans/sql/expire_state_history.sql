SELECT shop_id, mac, list_filter(history, lambda x: max_ts - x <= 14400000) AS history, inserts, dwell_ms, max_ts
FROM dwell_state
