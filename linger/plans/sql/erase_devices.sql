, device AS (
  SELECT DISTINCT replace(lower(trim(mac, E' \t\n\r\f\v')), '-', ':') AS mac FROM lookup_keys
  WHERE regexp_full_match(replace(lower(trim(mac, E' \t\n\r\f\v')), '-', ':'), '[0-9a-f]{2}(:[0-9a-f]{2}){5}')
)
SELECT mac,
  (SELECT count(*) FROM probe_log WHERE contains(replace(lower(value), '-', ':'), device.mac)) AS log_rows,
  (SELECT count(*) FROM dwell_kv WHERE contains(replace(lower("key"), '-', ':'), device.mac)) AS total_rows,
  (SELECT count(*) FROM dwell_state WHERE contains(replace(lower(dwell_state.mac), '-', ':'), device.mac)) AS state_rows
FROM device
