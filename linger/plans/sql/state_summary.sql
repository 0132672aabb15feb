, h AS (
  SELECT shop_id, mac, max_ts, dwell_ms, history,
         (SELECT coalesce(sum(CASE WHEN g <= 300000 THEN g ELSE 0 END), 0)
          FROM (SELECT history[i + 1] - history[i] AS g FROM range(1, len(history)) t(i))) AS history_ms
  FROM dwell_state
)
SELECT shop_id, mac, CAST(len(history) AS INTEGER) AS entries, list_min(history) AS first_ts, max_ts, dwell_ms,
       CAST(history_ms AS BIGINT) AS history_ms, CAST(dwell_ms - history_ms AS BIGINT) AS older_ms
FROM h
