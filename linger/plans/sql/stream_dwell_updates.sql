, kb AS (SELECT DISTINCT shop_id, mac, first_batch AS batch_id FROM dsight),
upto AS (
  SELECT kb.shop_id, kb.mac, kb.batch_id, c.ts_ms, c.arrival FROM kb JOIN cls c
    ON c.shop_id = kb.shop_id AND c.mac = kb.mac AND c.first_batch <= kb.batch_id
), ug AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac, batch_id ORDER BY ts_ms) AS g
  FROM upto WHERE arrival <> 'too_late'
), tl AS (
  SELECT shop_id, mac, batch_id, count(*) FILTER (WHERE arrival = 'too_late') AS too_late
  FROM upto GROUP BY shop_id, mac, batch_id
)
SELECT tl.batch_id, tl.shop_id, tl.mac,
       CAST(coalesce(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END), 0) AS BIGINT) AS dwell_ms,
       tl.too_late
FROM tl LEFT JOIN ug USING (shop_id, mac, batch_id)
GROUP BY tl.batch_id, tl.shop_id, tl.mac, tl.too_late
