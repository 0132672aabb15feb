, listed AS (SELECT DISTINCT shop_id, mmac FROM (SELECT shop_id, unnest(sensors) AS mmac FROM shops) WHERE mmac IS NOT NULL),
heard AS (
  SELECT shop_id, mmac, count(*) AS messages, max(log_ts) AS last_log_ts
  FROM parsed_log WHERE reject_reason IS NULL AND mmac IS NOT NULL GROUP BY shop_id, mmac
)
SELECT shop_id, mmac,
       CASE WHEN l.shop_id IS NOT NULL AND h.shop_id IS NOT NULL THEN 'ok' WHEN l.shop_id IS NOT NULL THEN 'silent'
            WHEN mmac IN (SELECT mmac FROM listed) THEN 'wrong_shop' ELSE 'unlisted' END AS status,
       coalesce(messages, 0) AS messages, last_log_ts
FROM heard h FULL JOIN listed l USING (shop_id, mmac)
