SELECT "partition", count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
       count(*)::DOUBLE / (SELECT count(*) FROM probe_log) AS share, min(log_ts) AS first_log_ts, max(log_ts) AS last_log_ts
FROM probe_log GROUP BY "partition"
