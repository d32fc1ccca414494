SELECT programinstanceid,
       count(*) FILTER (uid = 'IndConsult1') AS consultations,
       greatest(consultations - 1, 0) AS followups,
       max(executiondate) FILTER (uid = 'IndConsult1') AS last_consultation,
       count(*) FILTER (uid = 'IndClosure1') > 0 AS closed
FROM (SELECT DISTINCT programinstanceid FROM event_feed)
LEFT JOIN (FROM {{merge_events}} JOIN programstage USING (programstageid) WHERE NOT deleted)
    USING (programinstanceid)
GROUP BY programinstanceid
