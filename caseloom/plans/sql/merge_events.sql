SELECT * EXCLUDE (changeid, received),
       CASE WHEN programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)
            THEN 'updated' ELSE 'inserted' END AS origin
FROM event_feed
QUALIFY row_number() OVER (PARTITION BY programstageinstanceid ORDER BY changeid DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM programstageinstance ANTI JOIN event_feed USING (programstageinstanceid)
