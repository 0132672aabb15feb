SELECT "partition", reason, count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets
FROM (SELECT "partition", "offset",
             coalesce(reject_reason, CASE WHEN ts_ms <= 0 THEN 'not_after_epoch' END) AS reason
      FROM parsed_log)
WHERE reason IS NOT NULL
GROUP BY "partition", reason
