SELECT batch_id, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM probe_log GROUP BY batch_id, "partition"
