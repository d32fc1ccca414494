WITH results AS (
    SELECT programinstanceid, closure.programstageinstanceid, 'TK_MH58' AS code,
           count(visit.programstageinstanceid) AS result, max(visit.lastupdated) AS stamp
    FROM {{closures}} AS closure LEFT JOIN {{consultations}} AS visit USING (programinstanceid)
    GROUP BY ALL
)
SELECT * FROM {{computed_changes}}
