WITH results AS (
    SELECT programinstanceid, programstageinstanceid, 'TK_MH76' AS code, session_number AS result,
           max(lastupdated) OVER (PARTITION BY programinstanceid) + to_microseconds(1000 * session_number) AS stamp
    FROM {{consultations}}
)
SELECT * FROM {{computed_changes}}
