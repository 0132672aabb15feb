, s AS (
  SELECT shop_id, mac, first_batch, ts_ms FROM cls WHERE arrival = 'on_time'
  UNION
  SELECT shop_id, mac, first_batch, mark_ms FROM cls WHERE arrival = 'on_time' AND mark_ms > 0
), sg AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac, first_batch ORDER BY ts_ms) AS g FROM s
)
SELECT shop_id, mac, first_batch AS batch_id,
       CAST(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS BIGINT) AS on_time_ms
FROM sg GROUP BY shop_id, mac, first_batch
