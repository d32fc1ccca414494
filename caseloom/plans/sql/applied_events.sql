-- The event table after the upserts in `changes`.
SELECT event.* REPLACE (greatest(lastupdated, due) AS lastupdated)
FROM programstageinstance AS event
LEFT JOIN (
    SELECT programstageinstanceid, max(lastupdated) AS due FROM changes WHERE op = 'upsert' GROUP BY ALL
) USING (programstageinstanceid)
