, kept AS (SELECT shop_id, mac, ts_ms FROM cls WHERE arrival <> 'too_late'),
kg AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g,
         max(ts_ms) OVER (PARTITION BY shop_id, mac) AS newest FROM kept
), kn AS (
  SELECT *, count(*) FILTER (WHERE g IS NULL OR g > 300000) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS n FROM kg
)
SELECT shop_id, mac, min(ts_ms) AS start_ts, max(ts_ms) AS end_ts, max(ts_ms) - min(ts_ms) AS duration_ms,
       count(*) AS sightings, max(newest) - 14400000 > max(ts_ms) + 300000 AS closed
FROM kn GROUP BY shop_id, mac, n
