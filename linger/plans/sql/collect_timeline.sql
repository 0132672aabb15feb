SELECT shop_id, mac, list(ts_ms ORDER BY ts_ms) AS timeline FROM dsight GROUP BY shop_id, mac
