SELECT shop_id, mac, ts_ms, first_batch, copies FROM dsight
