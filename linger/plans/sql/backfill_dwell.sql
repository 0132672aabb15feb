SELECT d.shop_id, d.mac, d.dwell_ms, s.sightings
FROM dwell d JOIN (SELECT shop_id, mac, count(*) AS sightings FROM dsight GROUP BY shop_id, mac) s
  USING (shop_id, mac)
