, pos AS (
  SELECT CAST(regexp_extract(key, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS p, CAST(value AS BIGINT) AS n
  FROM probe_offsets
  WHERE regexp_extract(key, '^(.*)-([0-9]+)$', 1) = 'wifi-probe' AND regexp_full_match(value, '[0-9]+')
)
SELECT l."partition", l."offset", l.batch_id, l.value FROM probe_log l LEFT JOIN pos ON pos.p = l."partition"
WHERE pos.n IS NULL OR l."offset" >= pos.n
