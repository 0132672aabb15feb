, sd AS (SELECT DISTINCT mac, ts_ms // 86400000 AS d, shop_id FROM valid)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, count(DISTINCT a.mac) AS devices, count(*) AS device_days
FROM sd a JOIN sd b ON a.mac = b.mac AND a.d = b.d AND a.shop_id < b.shop_id GROUP BY 1, 2
