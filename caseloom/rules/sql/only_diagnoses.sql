-- The diagnosis of each case whose first visits, deleted ones included, hold exactly one.
SELECT programinstanceid, code, 'upsert' AS op, value, storedby, created, lastupdated
FROM {{readings}}
WHERE stage_uid = 'FirstVisit1' AND code = 'TK_MH5'
QUALIFY count(*) OVER (PARTITION BY programinstanceid) = 1 AND value IS NOT NULL
