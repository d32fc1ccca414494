SELECT programinstanceid, programstageinstanceid, executiondate, created, lastupdated, live,
       max(lastupdated) FILTER (live) OVER (PARTITION BY programinstanceid) AS stage_lastupdated
FROM {{visits}}
WHERE stage_uid = 'IndConsult1'
