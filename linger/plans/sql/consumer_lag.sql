, pos AS (
  SELECT CAST(regexp_extract(key, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS p, CAST(value AS BIGINT) AS n
  FROM probe_offsets
  WHERE regexp_extract(key, '^(.*)-([0-9]+)$', 1) = 'wifi-probe' AND regexp_full_match(value, '[0-9]+')
), e AS (SELECT "partition", max("offset") + 1 AS end_offset, min("offset") AS f FROM probe_log GROUP BY "partition")
SELECT e."partition", end_offset, pos.n AS stored_offset,
       CAST(greatest(end_offset - coalesce(pos.n, f), 0) AS BIGINT) AS lag
FROM e LEFT JOIN pos ON pos.p = e."partition"
