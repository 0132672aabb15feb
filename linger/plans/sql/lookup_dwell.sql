SELECT r.request_id, r.shop_id, r.mac, d.dwell_ms
FROM lookup_keys r LEFT JOIN dwell d ON d.shop_id = r.shop_id AND d.mac = r.mac
