WITH targets AS (
    SELECT programinstanceid, programstageinstanceid
    FROM {{visits}} JOIN programinstance USING (programinstanceid) JOIN programs USING (programid)
    WHERE uid = 'GroupCare01' AND stage_uid = 'GrpClosure1' AND from_start = 1
),
sessions AS (FROM {{visits}} WHERE stage_uid = 'GrpSession1' AND live),
fractions AS (
    SELECT programinstanceid, targets.programstageinstanceid,
           count(sessions.live) AS denominator, max(sessions.lastupdated) AS session_stamp,
           sum(whole) AS numerator, max(entry.lastupdated) AS attendance_stamp
    FROM targets
    LEFT JOIN sessions USING (programinstanceid)
    LEFT JOIN {{entries}} AS entry ON entry.programstageinstanceid = sessions.programstageinstanceid AND code = 'TK_GR1'
    GROUP BY ALL
),
results AS (
    SELECT programinstanceid, programstageinstanceid,
           unnest(['TK_GR3', 'TK_GR4', 'TK_GR5']) AS code,
           unnest([denominator::VARCHAR, numerator::VARCHAR, result::VARCHAR]) AS result,
           unnest([session_stamp, attendance_stamp, greatest(session_stamp, attendance_stamp)]) AS stamp
    FROM {{quotients}}
),
copies AS (
    SELECT programinstanceid, 'TK_GR2' AS code,
           sessions.programstageinstanceid AS source_event, targets.programstageinstanceid AS target_event
    FROM targets JOIN sessions USING (programinstanceid)
    WHERE from_end = 1
)
SELECT * EXCLUDE (storedby, created) FROM (FROM {{computed_changes}} UNION ALL FROM {{copied_changes}})
