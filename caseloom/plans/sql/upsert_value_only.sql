SELECT programstageinstanceid, dataelementid, newest.value,
       CASE WHEN is_stored THEN flag ELSE false END AS flag,
       CASE WHEN is_stored THEN storedby ELSE oldest.storedby END AS storedby,
       CASE WHEN is_stored THEN created ELSE oldest.created END AS created,
       CASE WHEN is_stored THEN lastupdated ELSE oldest.lastupdated END AS lastupdated
FROM (
    SELECT programstageinstanceid, dataelementid,
           first(change ORDER BY changeid) AS oldest, last(change ORDER BY changeid) AS newest
    FROM value_feed AS change WHERE op = 'upsert' GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT *, true AS is_stored FROM trackedentitydatavalue)
    USING (programstageinstanceid, dataelementid)
