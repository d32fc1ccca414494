-- The last change of a key decides its value; the last one that met no row decides who made the row.
WITH changes AS {{value_changes}},
last_change AS (
    FROM changes
    QUALIFY changeid = max(changeid) OVER (PARTITION BY programstageinstanceid, dataelementid)
),
last_insert AS (
    FROM changes WHERE op = 'upsert' AND NOT meets_row
    QUALIFY changeid = max(changeid) OVER (PARTITION BY programstageinstanceid, dataelementid)
)
SELECT programstageinstanceid, dataelementid,
       CASE WHEN last_change.op IS NULL THEN kept.value ELSE last_change.value END AS value,
       CASE WHEN last_insert.op IS NULL THEN flag ELSE false END AS flag,
       CASE WHEN last_insert.op IS NULL THEN kept.storedby ELSE last_insert.storedby END AS storedby,
       CASE WHEN last_insert.op IS NULL THEN kept.created ELSE last_insert.created END AS created,
       CASE WHEN last_change.op IS NULL THEN kept.lastupdated ELSE last_change.lastupdated END AS lastupdated
FROM (SELECT DISTINCT * FROM trackedentitydatavalue) AS kept
FULL JOIN last_change USING (programstageinstanceid, dataelementid)
LEFT JOIN last_insert USING (programstageinstanceid, dataelementid)
WHERE last_change.op IS DISTINCT FROM 'delete'
