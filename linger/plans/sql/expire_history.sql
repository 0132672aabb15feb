SELECT shop_id, mac, ts_ms FROM (
  SELECT shop_id, mac, ts_ms, max(ts_ms) OVER (PARTITION BY shop_id, mac) AS newest FROM dsight
) WHERE newest - ts_ms <= 14400000
