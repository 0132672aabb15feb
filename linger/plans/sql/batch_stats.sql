, m AS (SELECT batch_id, count(*) AS messages, count(reject_reason) AS rejected FROM parsed_log GROUP BY batch_id),
n AS (
  SELECT first_batch AS batch_id, count(*) AS new_sightings,
         count(*) FILTER (WHERE arrival = 'late') AS late,
         count(*) FILTER (WHERE arrival = 'too_late') AS too_late,
         count(DISTINCT (shop_id, mac)) AS keys
  FROM cls GROUP BY first_batch
)
SELECT m.batch_id, messages, rejected, coalesce(new_sightings, 0) AS new_sightings,
       coalesce(late, 0) AS late, coalesce(too_late, 0) AS too_late, coalesce(keys, 0) AS keys
FROM m LEFT JOIN n USING (batch_id)
