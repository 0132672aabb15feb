SELECT topic, "partition", "offset", value, batch_id FROM probe_log
