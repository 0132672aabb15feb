, kb AS (SELECT DISTINCT shop_id, mac, first_batch AS batch_id FROM dsight),
upto AS (
  SELECT kb.shop_id, kb.mac, kb.batch_id, d.ts_ms FROM kb JOIN dsight d
    ON d.shop_id = kb.shop_id AND d.mac = kb.mac AND d.first_batch <= kb.batch_id
), ug AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac, batch_id ORDER BY ts_ms) AS g FROM upto
)
SELECT shop_id, mac, batch_id, CAST(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END) AS BIGINT) AS dwell_ms
FROM ug GROUP BY shop_id, mac, batch_id
