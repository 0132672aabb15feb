SELECT mmac, count(*) AS messages, count(reject_reason) AS rejected, max(log_ts) AS last_log_ts,
       min(CASE WHEN reject_reason IS NULL AND ts_ms > 0 THEN epoch_us(log_ts) // 1000 - ts_ms END) AS min_delay_ms,
       max(CASE WHEN reject_reason IS NULL AND ts_ms > 0 THEN epoch_us(log_ts) // 1000 - ts_ms END) AS max_delay_ms
FROM parsed_log WHERE mmac IS NOT NULL GROUP BY mmac
