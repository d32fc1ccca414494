SELECT change.*,
       CASE WHEN op = 'upsert' AND dataelementid IS NULL THEN 'insert' WHEN op = 'upsert' THEN 'update'
            WHEN dataelementid IS NULL THEN 'none' ELSE 'remove' END AS effect
FROM {{pack_changes}} AS change
JOIN {{stamped_cases}} USING (programinstanceid)
LEFT JOIN {{entries}} USING (programstageinstanceid, code)
