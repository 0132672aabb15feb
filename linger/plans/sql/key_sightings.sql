SELECT shop_id || '-' || mac AS key_text, shop_id, mac, ts_ms FROM valid
