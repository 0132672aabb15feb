SELECT shop_id, mac, start_ts, end_ts, duration_ms, sightings FROM visits
