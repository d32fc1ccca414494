-- The value table after the rule changes in `changes`.
SELECT programstageinstanceid, dataelementid,
       CASE WHEN op IS NULL THEN kept.value ELSE change.value END AS value,
       CASE WHEN is_stored THEN flag ELSE false END AS flag,
       CASE WHEN is_stored THEN kept.storedby ELSE change.storedby END AS storedby,
       CASE WHEN is_stored THEN kept.created ELSE change.created END AS created,
       CASE WHEN op IS NULL THEN kept.lastupdated ELSE change.lastupdated END AS lastupdated
FROM (SELECT DISTINCT *, true AS is_stored FROM trackedentitydatavalue) AS kept
FULL JOIN (FROM changes JOIN dataelement USING (code)) AS change USING (programstageinstanceid, dataelementid)
WHERE op IS DISTINCT FROM 'delete'
