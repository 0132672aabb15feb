SELECT shop_id,
  CASE WHEN duration_ms = 0 THEN '0' WHEN duration_ms < 60000 THEN '<1m' WHEN duration_ms < 300000 THEN '1-5m'
       WHEN duration_ms < 900000 THEN '5-15m' WHEN duration_ms < 3600000 THEN '15-60m' ELSE '60m+' END AS bucket,
  count(*) AS visits, CAST(sum(duration_ms) AS BIGINT) AS dwell_ms
FROM visits GROUP BY 1, 2
