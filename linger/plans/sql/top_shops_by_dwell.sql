SELECT CAST(row_number() OVER (ORDER BY dwell_ms DESC, shop_id) AS INTEGER) AS rank, shop_id, dwell_ms FROM (
  SELECT shop_id, CAST(sum(dwell_ms) AS BIGINT) AS dwell_ms FROM dwell GROUP BY shop_id
) ORDER BY dwell_ms DESC, shop_id LIMIT 10
