, pos AS (
  SELECT CAST(regexp_extract(key, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS p, CAST(value AS BIGINT) AS n
  FROM probe_offsets
  WHERE regexp_extract(key, '^(.*)-([0-9]+)$', 1) = 'wifi-probe' AND regexp_full_match(value, '[0-9]+')
), rd AS (
  SELECT 'wifi-probe-' || l."partition" AS key, CAST(max(l."offset") + 1 AS VARCHAR) AS v
  FROM probe_log l LEFT JOIN pos ON pos.p = l."partition"
  WHERE pos.n IS NULL OR l."offset" >= pos.n GROUP BY l."partition"
)
SELECT coalesce(o.key, rd.key) AS key, coalesce(rd.v, o.value) AS value
FROM probe_offsets o FULL JOIN rd ON o.key = rd.key
