, pos AS (
  SELECT CAST(regexp_extract(key, '^wifi-probe-([0-9]+)$', 1) AS INTEGER) AS "partition", CAST(value AS BIGINT) AS next_offset
  FROM probe_offsets WHERE regexp_full_match(key, 'wifi-probe-[0-9]+') AND regexp_full_match(value, '[0-9]+')
), st AS (SELECT DISTINCT shop_id, mac, history, dwell_ms, max_ts FROM dwell_state),
rd AS (
  SELECT shop_id, mac, ts_ms, min(batch_id) AS b FROM valid LEFT JOIN pos USING ("partition")
  WHERE next_offset IS NULL OR "offset" >= next_offset GROUP BY shop_id, mac, ts_ms
), rm AS (
  SELECT *, greatest(coalesce(max(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY b RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
                     coalesce((SELECT max_ts FROM st WHERE st.shop_id = rd.shop_id AND st.mac = rd.mac), 0)) AS mark FROM rd
), old AS (SELECT shop_id, mac, unnest(history) AS ts_ms FROM st),
points AS (SELECT * FROM old UNION SELECT shop_id, mac, ts_ms FROM rm WHERE ts_ms >= mark - 14400000),
pg AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM points),
og AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS g FROM old),
every AS (
  SELECT shop_id, mac, dwell_ms AS ms, max_ts AS newest, 0 AS late FROM st
  UNION ALL SELECT shop_id, mac, CASE WHEN g <= 300000 THEN g ELSE 0 END, ts_ms, 0 FROM pg
  UNION ALL SELECT shop_id, mac, CASE WHEN g <= 300000 THEN -g ELSE 0 END, ts_ms, 0 FROM og
  UNION ALL SELECT shop_id, mac, 0, 0, 1 FROM rm WHERE ts_ms < mark - 14400000
)
SELECT shop_id, mac, CAST(sum(ms) AS BIGINT) AS dwell_ms, max(newest) AS max_ts, CAST(sum(late) AS BIGINT) AS too_late
FROM every GROUP BY shop_id, mac
