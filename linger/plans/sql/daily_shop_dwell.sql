SELECT shop_id, CAST(to_timestamp(start_ts / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS visits,
       count(DISTINCT mac) AS visitors, CAST(sum(duration_ms) AS BIGINT) AS dwell_ms
FROM visits GROUP BY 1, 2
