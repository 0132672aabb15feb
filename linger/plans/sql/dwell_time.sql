SELECT shop_id, mac, dwell_ms FROM dwell
