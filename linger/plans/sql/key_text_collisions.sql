SELECT k AS key_text, count(*) AS pairs, k IN (SELECT key FROM dwell_kv) AS in_store FROM (
  SELECT DISTINCT shop_id, mac, shop_id || '-' || mac AS k FROM valid) GROUP BY k HAVING count(*) > 1
