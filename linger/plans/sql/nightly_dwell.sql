, arrived AS (
  SELECT shop_id, mac, ts_ms, ts_ms // 86400000 AS d, epoch_ms(min(log_ts)) // 86400000 AS r
  FROM valid GROUP BY shop_id, mac, ts_ms
), runs AS (
  SELECT shop_id, d, r, count(*) AS new_sightings FROM arrived GROUP BY shop_id, d, r
), known AS (
  SELECT runs.r, a.shop_id, a.d, a.mac,
         a.ts_ms - lag(a.ts_ms) OVER (PARTITION BY runs.r, a.shop_id, a.d, a.mac ORDER BY a.ts_ms) AS g
  FROM runs JOIN arrived a ON a.shop_id = runs.shop_id AND a.d = runs.d AND a.r <= runs.r
), figures AS (
  SELECT r, shop_id, d, count(DISTINCT mac) AS visitors, CAST(coalesce(sum(g) FILTER (WHERE g <= 300000), 0) AS BIGINT) AS ms
  FROM known GROUP BY r, shop_id, d
)
SELECT DATE '1970-01-01' + CAST(r AS INTEGER) AS run_day, shop_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       new_sightings, visitors, ms AS dwell_ms, lag(ms) OVER (PARTITION BY shop_id, d ORDER BY r) AS previous_ms
FROM runs JOIN figures USING (r, shop_id, d)
