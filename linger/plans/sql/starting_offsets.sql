, stored AS (
  SELECT CAST(regexp_extract(key, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS part, min(CAST(value AS BIGINT)) AS next_offset
  FROM probe_offsets WHERE regexp_full_match(key, 'wifi-probe-[0-9]+') AND regexp_full_match(value, '[0-9]+') GROUP BY 1
)
SELECT 'wifi-probe' AS topic, '{"wifi-probe":{' || string_agg('"' || p || '":' || coalesce(next_offset, -2), ',' ORDER BY p) || '}}' AS starting_offsets
FROM (SELECT DISTINCT "partition" AS p FROM probe_log) LEFT JOIN stored ON part = p
