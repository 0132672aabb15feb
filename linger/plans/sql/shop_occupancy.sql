, mins AS (
  SELECT shop_id, mac, unnest(generate_series(start_ts - start_ts % 60000, end_ts - end_ts % 60000, 60000)) AS m
  FROM visits
)
SELECT shop_id, to_timestamp(m // 1000) AS minute_start, count(DISTINCT mac) AS devices FROM mins GROUP BY 1, 2
