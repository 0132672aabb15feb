SELECT "partition", "offset", count(*) AS reads, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM probe_log GROUP BY "partition", "offset" HAVING count(*) > 1
