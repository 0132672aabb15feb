SELECT "partition", "offset", batch_id, shop_id, mac, mmac, ts_ms, reject_reason FROM parsed_log
