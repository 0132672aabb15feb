SELECT shop_id, mac, CAST(to_timestamp(start_ts / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(duration_ms) AS BIGINT) AS day_dwell_ms, count(*) AS visits
FROM visits GROUP BY 1, 2, 3 HAVING sum(duration_ms) >= 8 * 3600000
