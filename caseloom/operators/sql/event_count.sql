SELECT programinstanceid, count(*) FILTER (live) AS live_events, count(live) AS all_events,
       max(lastupdated) FILTER (live) AS lastupdated
FROM programinstance
LEFT JOIN (FROM {{visits}} WHERE stage_uid IN ('FirstVisit1', 'IndConsult1')) USING (programinstanceid)
GROUP BY programinstanceid
