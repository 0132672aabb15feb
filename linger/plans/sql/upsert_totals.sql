, acc AS (SELECT shop_id, mac, ts_ms FROM cls WHERE arrival <> 'too_late'),
ag AS (
  SELECT shop_id, mac, sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS d FROM (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM acc) GROUP BY 1, 2
), ks AS (SELECT DISTINCT shop_id, mac FROM cls),
nt AS (
  SELECT ks.shop_id || '-' || ks.mac AS key, CAST(max(CAST(coalesce(ag.d, 0) AS BIGINT)) AS VARCHAR) AS v
  FROM ks LEFT JOIN ag USING (shop_id, mac) GROUP BY 1
)
SELECT coalesce(o.key, nt.key) AS key, coalesce(nt.v, o.value) AS value FROM dwell_kv o FULL JOIN nt ON o.key = nt.key
