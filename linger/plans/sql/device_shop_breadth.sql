SELECT s.mac, s.shops, s.days, v.visits, v.dwell_ms FROM
  (SELECT mac, count(DISTINCT shop_id) AS shops, count(DISTINCT ts_ms // 86400000) AS days FROM valid GROUP BY mac) s
  JOIN (SELECT mac, count(*) AS visits, CAST(sum(duration_ms) AS BIGINT) AS dwell_ms FROM visits GROUP BY mac) v USING (mac)
