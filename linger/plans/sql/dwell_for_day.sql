, day_rows AS (
  SELECT DISTINCT shop_id, mac, ts_ms FROM valid
  WHERE ts_ms >= 1773014400000 AND ts_ms < 1773100800000
), day_gaps AS (
  SELECT shop_id, mac, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM day_rows
)
SELECT shop_id, mac, CAST(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS BIGINT) AS dwell_ms
FROM day_gaps GROUP BY shop_id, mac
