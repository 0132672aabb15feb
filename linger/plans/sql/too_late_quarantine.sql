SELECT shop_id, mac, ts_ms, first_batch, mark_ms, mark_ms - ts_ms AS lateness_ms FROM cls WHERE arrival = 'too_late'
