SELECT shop_id, mac, ts_ms, first_batch, mark_ms, arrival FROM cls
