SELECT r.request_id, CASE WHEN regexp_full_match(kv.value, '[0-9]+') THEN CAST(kv.value AS BIGINT) END AS dwell_ms
FROM lookup_keys r LEFT JOIN dwell_kv kv ON kv.key = r.shop_id || '-' || r.mac
