, logged AS (
  SELECT shop_id, mac, ts_ms, ts_ms // 86400000 AS d, epoch_us(min(log_ts)) < (ts_ms // 86400000 + 1) * 86400000000 AS in_time
  FROM valid GROUP BY shop_id, mac, ts_ms
), fin AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac, d ORDER BY ts_ms) AS g FROM logged
), clo AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac, d ORDER BY ts_ms) AS g FROM logged WHERE in_time
), f AS (
  SELECT shop_id, d, coalesce(sum(g) FILTER (WHERE g <= 300000), 0) AS ms, count(*) FILTER (WHERE NOT in_time) AS late FROM fin GROUP BY shop_id, d
), c AS (
  SELECT shop_id, d, coalesce(sum(g) FILTER (WHERE g <= 300000), 0) AS ms FROM clo GROUP BY shop_id, d
)
SELECT shop_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(coalesce(c.ms, 0) AS BIGINT) AS closing_ms, CAST(f.ms AS BIGINT) AS final_ms,
       CAST(f.ms - coalesce(c.ms, 0) AS BIGINT) AS added_ms, late AS after_close
FROM f LEFT JOIN c USING (shop_id, d)
