SELECT programs.uid AS program_uid, programinstanceid, stage_uid, programstageinstanceid, executiondate, deleted,
       visit.lastupdated AS event_lastupdated, dataelementid, code, value, storedby,
       entry.created, entry.lastupdated
FROM {{entries}} AS entry
JOIN {{visits}} AS visit USING (programstageinstanceid)
JOIN programinstance USING (programinstanceid)
JOIN programs USING (programid)
WHERE stage_uid IS NOT NULL AND dataelementid IN (SELECT dataelementid FROM dataelement)
