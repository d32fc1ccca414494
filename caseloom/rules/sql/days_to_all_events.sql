SELECT programinstanceid, closure.programstageinstanceid, 'TK_MH24' AS code, 'upsert' AS op,
       (closure.executiondate::DATE - intake.executiondate::DATE)::VARCHAR AS value, 'auto-generated' AS storedby,
       TIMESTAMP '2025-01-01' AS created, TIMESTAMP '2025-01-01' AS lastupdated
FROM {{stage_events_all}} AS closure
LEFT JOIN (FROM {{visits}} WHERE stage_uid = 'FirstVisit1') AS intake USING (programinstanceid)
QUALIFY count(*) OVER (PARTITION BY programinstanceid) = 1
