SELECT DISTINCT programstageinstanceid, programinstanceid
FROM trackedentitydatavalue LEFT JOIN programstageinstance USING (programstageinstanceid)
