SELECT shop_id, count(*) AS sightings,
       count(*) FILTER (WHERE arrival = 'late') AS late,
       count(*) FILTER (WHERE arrival = 'too_late') AS too_late,
       (count(*) FILTER (WHERE arrival <> 'on_time'))::DOUBLE / count(*) AS late_share
FROM cls GROUP BY shop_id
