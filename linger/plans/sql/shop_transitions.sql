SELECT from_shop, to_shop, count(*) AS transitions, count(DISTINCT mac) AS devices FROM (
  SELECT mac, lag(shop_id) OVER (PARTITION BY mac ORDER BY start_ts, shop_id) AS from_shop, shop_id AS to_shop FROM visits)
WHERE from_shop IS NOT NULL AND from_shop <> to_shop GROUP BY 1, 2
