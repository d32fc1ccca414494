WITH ends AS (
    SELECT programinstanceid,
           max(programstageinstanceid) FILTER (from_start = 1) AS first_event,
           max(programstageinstanceid) FILTER (from_end = 1) AS last_event
    FROM {{consultations}} GROUP BY ALL
),
findings AS (
    SELECT programinstanceid,
           max(value) FILTER (code = 'TK_MH13' AND from_start = 1) AS first_severity,
           max(value) FILTER (code = 'TK_MH14' AND from_end = 1) AS last_rating,
           sum(whole) FILTER (code = 'TK_MH67')::BIGINT AS beneficiaries,
           max(lastupdated) FILTER (code = 'TK_MH67') AS beneficiaries_lastupdated
    FROM {{readings}} WHERE stage_uid = 'IndConsult1' AND live GROUP BY ALL
),
contacts AS (
    SELECT programinstanceid, count(*) AS visits, max(lastupdated) AS visits_lastupdated
    FROM {{visits}} WHERE stage_uid IN ('FirstVisit1', 'IndConsult1') AND live GROUP BY ALL
)
SELECT programinstanceid, first_event, last_event, first_severity, last_rating,
       coalesce(visits, 0) AS visits, visits_lastupdated, beneficiaries, beneficiaries_lastupdated
FROM programinstance
LEFT JOIN ends USING (programinstanceid)
LEFT JOIN findings USING (programinstanceid)
LEFT JOIN contacts USING (programinstanceid)
