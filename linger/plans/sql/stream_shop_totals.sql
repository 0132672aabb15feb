, acc AS (
  SELECT shop_id, mac, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g
  FROM cls WHERE arrival <> 'too_late'
), a AS (
  SELECT shop_id, mac, sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS dwell_ms FROM acc GROUP BY shop_id, mac
), t AS (SELECT shop_id, mac, count(*) FILTER (WHERE arrival = 'too_late') AS too_late FROM cls GROUP BY shop_id, mac)
SELECT t.shop_id, count(*) AS keys, CAST(sum(coalesce(a.dwell_ms, 0)) AS BIGINT) AS dwell_ms,
       CAST(sum(t.too_late) AS BIGINT) AS too_late
FROM t LEFT JOIN a USING (shop_id, mac) GROUP BY t.shop_id
