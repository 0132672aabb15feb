, gap_limit AS (SELECT unnest([60000, 120000, 300000, 600000, 1800000])::BIGINT AS gap_ms
), retention AS (SELECT unnest([3600000, 14400000, 43200000, 86400000, NULL])::BIGINT AS retention_ms
), late AS (
  SELECT retention_ms, count(cls.ts_ms) AS too_late
  FROM retention LEFT JOIN cls ON cls.ts_ms < cls.mark_ms - retention_ms GROUP BY retention_ms
), steps AS (
  SELECT retention_ms, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY retention_ms, shop_id, mac ORDER BY ts_ms) AS g
  FROM retention JOIN cls ON retention_ms IS NULL OR ts_ms >= mark_ms - retention_ms
)
SELECT l.gap_ms, late.retention_ms, any_value(late.too_late) AS too_late,
       count(s.ts_ms) FILTER (WHERE s.g IS NULL OR s.g > l.gap_ms) AS visits,
       CAST(coalesce(sum(s.g) FILTER (WHERE s.g <= l.gap_ms), 0) AS BIGINT) AS dwell_ms
FROM gap_limit l CROSS JOIN late LEFT JOIN steps s ON s.retention_ms IS NOT DISTINCT FROM late.retention_ms
GROUP BY l.gap_ms, late.retention_ms
