SELECT shop_id, CAST(r AS INTEGER) AS rank, mac, dwell_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY dwell_ms DESC, mac) AS r FROM dwell) WHERE r <= 3
