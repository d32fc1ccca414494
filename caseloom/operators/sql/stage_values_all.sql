SELECT programinstanceid, programstageinstanceid, stage_uid, code, live, value, storedby, lastupdated
FROM {{readings}}
WHERE stage_uid = 'FirstVisit1' AND code = 'TK_MH5'
