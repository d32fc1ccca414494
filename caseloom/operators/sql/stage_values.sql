SELECT programinstanceid, programstageinstanceid, stage_uid, code, live, value, storedby, lastupdated
FROM {{readings}}
WHERE stage_uid IN ('FirstVisit1', 'IndConsult1') AND code IN ('TK_MH12', 'TK_MH13', 'TK_MH14')
