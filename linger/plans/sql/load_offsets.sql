SELECT topic, CAST(part AS INTEGER) AS "partition", CAST(value AS BIGINT) AS next_offset FROM (
  SELECT regexp_extract(key, '^(.*)-([0-9]+)$', 1) AS topic, regexp_extract(key, '^(.*)-([0-9]+)$', 2) AS part, value
  FROM probe_offsets)
WHERE topic = 'wifi-probe' AND part <> '' AND regexp_full_match(value, '[0-9]+')
