, one AS (
  SELECT DISTINCT trim(shop_id, E' \t\n\r\f\v') AS shop_id, replace(lower(trim(mac, E' \t\n\r\f\v')), '-', ':') AS mac, ts_ms FROM valid
), step AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM one
), numbered AS (
  SELECT *, count(*) FILTER (WHERE g IS NULL OR g > 300000) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS n FROM step
), stay AS (
  SELECT shop_id, mac, min(ts_ms) AS s, max(ts_ms) AS e FROM numbered GROUP BY shop_id, mac, n
)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, count(DISTINCT a.mac) AS devices,
       CAST(sum(least(a.e, b.e) - greatest(a.s, b.s)) AS BIGINT) AS overlap_ms
FROM stay a JOIN stay b ON a.mac = b.mac AND a.shop_id < b.shop_id AND least(a.e, b.e) > greatest(a.s, b.s)
GROUP BY a.shop_id, b.shop_id
