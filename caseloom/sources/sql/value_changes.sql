-- Every upsert and delete once, with whether its key is present just before it.
SELECT change.*,
       coalesce(lag(op) OVER (PARTITION BY programstageinstanceid, dataelementid ORDER BY changeid) = 'upsert',
                is_stored, false) AS meets_row
FROM (SELECT DISTINCT * FROM value_feed WHERE op IN ('upsert', 'delete')) AS change
LEFT JOIN (SELECT DISTINCT programstageinstanceid, dataelementid, true AS is_stored FROM trackedentitydatavalue)
    USING (programstageinstanceid, dataelementid)
