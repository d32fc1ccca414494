SELECT programinstanceid, stage_uid,
       opening.programstageinstanceid AS first_event, opening.executiondate AS first_date,
       ending.programstageinstanceid AS last_event, ending.executiondate AS last_date
FROM (FROM {{visits}} WHERE from_start = 1) AS opening
JOIN (FROM {{visits}} WHERE from_end = 1) AS ending USING (programinstanceid, stage_uid)
