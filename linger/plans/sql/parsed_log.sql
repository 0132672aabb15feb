-- Every log row decoded into shop, device, sensor and event time, or a reject
-- reason. Used as the first step of the other reference queries.
WITH decoded AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value END AS body
  FROM probe_log
), fields AS (
  SELECT *,
         body->>'$.id' AS f_id, body->>'$.mac' AS f_mac, body->>'$.mmac' AS f_mmac,
         body->>'$.time' AS f_time,
         regexp_replace(body->>'$.time', '^[A-Z][a-z]{2},? ', '') AS f_bare
  FROM decoded
), timed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(f_time, '\d{4}/\d{2}/\d{2} \d{1,2}:\d{1,2}:\d{1,2}')
        THEN epoch_ms(try_strptime(f_time, '%Y/%m/%d %H:%M:%S'))
      WHEN regexp_full_match(f_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
        THEN epoch_ms(try_strptime(f_time, '%m/%d/%Y %H:%M:%S'))
      WHEN regexp_full_match(f_time, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d{1,2} \d{1,2}:\d{1,2}:\d{1,2} \d{4}')
        THEN epoch_ms(try_strptime(f_bare, '%b %d %H:%M:%S %Y'))
      WHEN regexp_full_match(f_time, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d{1,2} \d{1,2}:\d{1,2}:\d{1,2} GMT \d{4}')
        THEN epoch_ms(try_strptime(f_bare, '%b %d %H:%M:%S GMT %Y'))
      WHEN regexp_full_match(f_time, '[A-Z][a-z]{2}, \d{1,2} [A-Z][a-z]{2} \d{4} \d{1,2}:\d{1,2}:\d{1,2} GMT')
        THEN epoch_ms(try_strptime(f_bare, '%d %b %Y %H:%M:%S GMT'))
      WHEN regexp_full_match(f_time, '\d{1,2} [A-Z][a-z]{2} \d{4} \d{1,2}:\d{1,2}:\d{1,2} [+-]\d{4}')
        THEN epoch_ms(try_strptime(f_time, '%d %b %Y %H:%M:%S %z'))
    END AS f_ts
  FROM fields
), parsed_log AS (
  SELECT topic, "partition", "offset", "key", value, log_ts, batch_id,
         f_id AS shop_id, f_mac AS mac, f_mmac AS mmac, f_time AS time_text,
         CASE WHEN body IS NULL THEN 'bad_json'
              WHEN f_id IS NULL OR f_id = '' OR f_mac IS NULL OR f_mac = '' THEN 'missing_key'
              WHEN f_ts IS NULL THEN 'bad_time' END AS reject_reason,
         CASE WHEN body IS NOT NULL AND f_id <> '' AND f_mac <> '' THEN f_ts END AS ts_ms
  FROM timed
), valid AS (
  SELECT * FROM parsed_log WHERE reject_reason IS NULL AND ts_ms > 0
), dsight AS (
  SELECT shop_id, mac, ts_ms, min(batch_id) AS first_batch, count(*) AS copies
  FROM valid GROUP BY shop_id, mac, ts_ms
), gaps AS (
  SELECT shop_id, mac, ts_ms, first_batch,
         ts_ms - lag(ts_ms) OVER (PARTITION BY shop_id, mac ORDER BY ts_ms) AS gap_ms
  FROM dsight
), vis AS (
  SELECT shop_id, mac, ts_ms,
         sum(CASE WHEN gap_ms IS NULL OR gap_ms > 300000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY shop_id, mac ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS visit_no
  FROM gaps
), visits AS (
  SELECT shop_id, mac, min(ts_ms) AS start_ts, max(ts_ms) AS end_ts,
         max(ts_ms) - min(ts_ms) AS duration_ms, count(*) AS sightings
  FROM vis GROUP BY shop_id, mac, visit_no
), dwell AS (
  SELECT shop_id, mac, CAST(sum(CASE WHEN gap_ms <= 300000 THEN gap_ms ELSE 0 END) AS BIGINT) AS dwell_ms
  FROM gaps GROUP BY shop_id, mac
), pb AS (
  SELECT shop_id, mac, first_batch, max(ts_ms) AS bmax FROM dsight GROUP BY shop_id, mac, first_batch
), marks AS (
  SELECT shop_id, mac, first_batch,
         coalesce(max(bmax) OVER (PARTITION BY shop_id, mac ORDER BY first_batch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark_ms
  FROM pb
), cls AS (
  SELECT d.shop_id, d.mac, d.ts_ms, d.first_batch, m.mark_ms,
         CASE WHEN d.ts_ms >= m.mark_ms THEN 'on_time'
              WHEN d.ts_ms < m.mark_ms - 14400000 THEN 'too_late' ELSE 'late' END AS arrival
  FROM dsight d JOIN marks m USING (shop_id, mac, first_batch)
), nb AS (
  SELECT a.*,
    (SELECT max(b.ts_ms) FROM dsight b WHERE b.shop_id = a.shop_id AND b.mac = a.mac
       AND b.ts_ms < a.ts_ms AND b.first_batch <= a.first_batch) AS prev_any,
    (SELECT min(b.ts_ms) FROM dsight b WHERE b.shop_id = a.shop_id AND b.mac = a.mac
       AND b.ts_ms > a.ts_ms AND b.first_batch < a.first_batch) AS next_any
  FROM cls a
)
