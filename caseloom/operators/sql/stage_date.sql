SELECT programinstanceid, count(stage_uid) AS events,
       CASE WHEN count(stage_uid) = 1 THEN min(executiondate) END AS executiondate
FROM programinstance LEFT JOIN (FROM {{visits}} WHERE stage_uid = 'FirstVisit1') USING (programinstanceid)
GROUP BY programinstanceid
