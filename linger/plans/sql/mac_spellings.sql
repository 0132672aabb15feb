SELECT norm_mac, count(DISTINCT mac) AS spellings, list(DISTINCT mac ORDER BY mac) AS variants,
       count(*) AS sightings
FROM (SELECT replace(lower(trim(mac)), '-', ':') AS norm_mac, mac FROM valid)
GROUP BY norm_mac HAVING count(DISTINCT mac) > 1
