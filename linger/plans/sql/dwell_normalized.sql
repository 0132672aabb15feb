, norm_rows AS (
  SELECT DISTINCT trim(shop_id, E' \t\n\r\f\v') AS shop_id, replace(lower(trim(mac, E' \t\n\r\f\v')), '-', ':') AS mac, ts_ms FROM valid
), norm_gaps AS (
  SELECT shop_id, mac, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM norm_rows
)
SELECT shop_id, mac, CAST(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS BIGINT) AS dwell_ms
FROM norm_gaps GROUP BY shop_id, mac
