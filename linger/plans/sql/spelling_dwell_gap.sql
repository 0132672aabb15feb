, norm_rows AS (
  SELECT DISTINCT trim(shop_id) AS shop_id, replace(lower(trim(mac)), '-', ':') AS mac, ts_ms FROM valid
), norm_gaps AS (
  SELECT shop_id, mac, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM norm_rows
), merged AS (
  SELECT shop_id, mac, CAST(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS BIGINT) AS merged_ms
  FROM norm_gaps GROUP BY shop_id, mac
), split AS (
  SELECT trim(shop_id) AS shop_id, replace(lower(trim(mac)), '-', ':') AS mac, count(*) AS spellings,
         CAST(sum(dwell_ms) AS BIGINT) AS split_ms
  FROM dwell GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT s.shop_id, s.mac, s.spellings, s.split_ms, m.merged_ms, m.merged_ms - s.split_ms AS gap_ms
FROM split s JOIN merged m USING (shop_id, mac)
