, acc AS (
  SELECT shop_id, mac, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g
  FROM cls WHERE arrival <> 'too_late'
), a AS (
  SELECT shop_id, mac, CAST(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS BIGINT) AS dwell_ms, max(ts_ms) AS max_ts
  FROM acc GROUP BY shop_id, mac
), t AS (SELECT shop_id, mac, count(*) FILTER (WHERE arrival = 'too_late') AS too_late FROM cls GROUP BY shop_id, mac)
SELECT t.shop_id, t.mac, coalesce(a.dwell_ms, 0) AS dwell_ms, t.too_late
FROM t LEFT JOIN a USING (shop_id, mac)
