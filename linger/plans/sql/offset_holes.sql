SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "offset") AS present,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM probe_log GROUP BY "partition"
