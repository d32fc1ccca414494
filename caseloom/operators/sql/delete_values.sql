SELECT DISTINCT * FROM trackedentitydatavalue
ANTI JOIN (FROM value_feed WHERE op = 'delete') USING (programstageinstanceid, dataelementid)
