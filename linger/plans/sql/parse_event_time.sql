SELECT DISTINCT time_text, ts_ms FROM (
  SELECT f_time AS time_text, f_ts AS ts_ms FROM timed WHERE body IS NOT NULL AND f_time IS NOT NULL
)
