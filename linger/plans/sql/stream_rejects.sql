SELECT "partition", "offset", batch_id, value, reject_reason AS reason FROM parsed_log WHERE reject_reason IS NOT NULL
