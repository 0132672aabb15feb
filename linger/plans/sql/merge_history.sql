, st AS (SELECT DISTINCT shop_id, mac, history FROM dwell_state),
pts AS (
  SELECT shop_id, mac, unnest(history) AS ts_ms FROM st
  UNION SELECT shop_id, mac, ts_ms FROM valid
), ks AS (SELECT shop_id, mac FROM st UNION SELECT shop_id, mac FROM valid)
SELECT ks.shop_id, ks.mac,
       coalesce((SELECT list(p.ts_ms ORDER BY p.ts_ms) FROM pts p WHERE p.shop_id = ks.shop_id AND p.mac = ks.mac),
                []::BIGINT[]) AS history
FROM ks
