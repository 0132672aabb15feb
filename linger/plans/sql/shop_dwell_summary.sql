SELECT v.shop_id, v.visitors, n.visits, d.dwell_ms, d.dwell_ms::DOUBLE / v.visitors AS avg_dwell_ms
FROM (SELECT shop_id, count(DISTINCT mac) AS visitors FROM valid GROUP BY shop_id) v
JOIN (SELECT shop_id, count(*) AS visits FROM visits GROUP BY shop_id) n USING (shop_id)
JOIN (SELECT shop_id, CAST(sum(dwell_ms) AS BIGINT) AS dwell_ms FROM dwell GROUP BY shop_id) d USING (shop_id)
