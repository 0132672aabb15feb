, nr AS (
  SELECT DISTINCT trim(shop_id, E' \t\n\r\f\v') AS shop_id, replace(lower(trim(mac, E' \t\n\r\f\v')), '-', ':') AS mac, ts_ms FROM valid
), ng AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM nr
), nn AS (
  SELECT *, count(*) FILTER (WHERE g IS NULL OR g > 300000) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS n FROM ng
), nv AS (
  SELECT shop_id, mac, CAST(make_timestamp(min(ts_ms) * 1000) AS DATE) AS day, max(ts_ms) - min(ts_ms) AS ms FROM nn GROUP BY shop_id, mac, n
), stays AS (
  SELECT *, (SELECT min(city) FROM shops s WHERE s.shop_id = nv.shop_id) AS city FROM nv
  QUALIFY sum(ms) OVER (PARTITION BY shop_id, mac, day) < 28800000
)
SELECT 'shop' AS level, day, city, shop_id, count(DISTINCT mac) AS visitors, count(*) AS visits, CAST(sum(ms) AS BIGINT) AS dwell_ms FROM stays GROUP BY day, city, shop_id
UNION ALL
SELECT 'city', day, city, NULL, count(DISTINCT mac), count(*), CAST(sum(ms) AS BIGINT) FROM stays GROUP BY day, city
UNION ALL
SELECT 'all', day, NULL, NULL, count(DISTINCT mac), count(*), CAST(sum(ms) AS BIGINT) FROM stays GROUP BY day
