, c AS (SELECT DISTINCT shop_id, city FROM shops)
SELECT c.city, count(DISTINCT d.shop_id) AS shops, count(*) AS visitors, CAST(sum(d.dwell_ms) AS BIGINT) AS dwell_ms
FROM dwell d LEFT JOIN c USING (shop_id) GROUP BY c.city
