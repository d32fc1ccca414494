SELECT dataelementid, code,
       count(*) FILTER (op = 'upsert' AND NOT meets_row) AS inserted,
       count(*) FILTER (op = 'upsert' AND meets_row) AS updated,
       count(*) FILTER (op = 'delete' AND meets_row) AS removed,
       count(*) FILTER (op = 'delete' AND NOT meets_row) AS missed,
       count(*) FILTER (op IS NULL) AS rejected
FROM (SELECT DISTINCT changeid, dataelementid FROM value_feed)
LEFT JOIN {{value_changes}} USING (changeid, dataelementid)
LEFT JOIN dataelement USING (dataelementid)
GROUP BY ALL
