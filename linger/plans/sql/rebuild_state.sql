, pos AS (
  SELECT CAST(regexp_extract(key, '^wifi-probe-([0-9]+)$', 1) AS INTEGER) AS "partition", CAST(value AS BIGINT) AS next_offset
  FROM probe_offsets WHERE regexp_full_match(key, 'wifi-probe-[0-9]+') AND regexp_full_match(value, '[0-9]+')
), rd AS (
  SELECT shop_id, mac, ts_ms, min(batch_id) AS b FROM valid JOIN pos USING ("partition")
  WHERE "offset" < next_offset GROUP BY shop_id, mac, ts_ms
), rm AS (
  SELECT *, coalesce(max(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY b RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark FROM rd
), ra AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g,
         max(ts_ms) OVER (PARTITION BY shop_id, mac) AS newest
  FROM rm WHERE ts_ms >= mark - 14400000
), late AS (
  SELECT shop_id, mac, count(*) FILTER (WHERE ts_ms < mark - 14400000) AS too_late FROM rm GROUP BY shop_id, mac
)
SELECT shop_id, mac, list(ts_ms ORDER BY ts_ms) FILTER (WHERE ts_ms >= newest - 14400000) AS history,
       CAST(coalesce(sum(g) FILTER (WHERE g <= 300000), 0) AS BIGINT) AS dwell_ms, max(ts_ms) AS max_ts, any_value(too_late) AS too_late
FROM ra JOIN late USING (shop_id, mac) GROUP BY shop_id, mac
