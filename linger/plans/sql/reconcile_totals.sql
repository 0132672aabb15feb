, c AS (SELECT shop_id || '-' || mac AS key, CAST(sum(dwell_ms) AS BIGINT) AS computed_ms FROM dwell GROUP BY 1),
s AS (SELECT key, CASE WHEN regexp_full_match(value, '[0-9]+') THEN CAST(value AS BIGINT) END AS stored_ms FROM dwell_kv)
SELECT coalesce(s.key, c.key) AS key, stored_ms, computed_ms, computed_ms - stored_ms AS diff_ms
FROM s FULL JOIN c ON s.key = c.key
