SELECT shop_id, mac, min(start_ts) AS first_ts, max(end_ts) AS max_ts,
       CAST(sum(sightings) AS BIGINT) AS sightings, count(*) AS visits,
       CAST(sum(duration_ms) AS BIGINT) AS dwell_ms
FROM visits GROUP BY shop_id, mac
