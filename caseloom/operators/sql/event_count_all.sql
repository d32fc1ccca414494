SELECT programinstanceid, count(*) FILTER (stage_uid = 'IndConsult1') AS all_events
FROM programinstance LEFT JOIN {{visits}} USING (programinstanceid)
GROUP BY programinstanceid
