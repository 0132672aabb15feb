SELECT "partition", "offset", batch_id, shop_id, mac, ts_ms FROM valid
