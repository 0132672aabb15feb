, mins AS (
  SELECT shop_id, mac, unnest(generate_series(start_ts - start_ts % 60000, end_ts - end_ts % 60000, 60000)) AS m
  FROM visits
), occ AS (SELECT shop_id, m, count(DISTINCT mac) AS devices FROM mins GROUP BY 1, 2),
pk AS (SELECT shop_id, m // 86400000 AS d, max(devices) AS peak, count(*) AS occupied FROM occ GROUP BY 1, 2)
SELECT pk.shop_id, CAST(make_timestamp(pk.d * 86400000 * 1000) AS DATE) AS day, pk.peak AS peak_devices,
       to_timestamp(min(occ.m) // 1000) AS peak_minute, pk.occupied AS occupied_minutes
FROM pk JOIN occ ON occ.shop_id = pk.shop_id AND occ.m // 86400000 = pk.d AND occ.devices = pk.peak
GROUP BY pk.shop_id, pk.d, pk.peak, pk.occupied
