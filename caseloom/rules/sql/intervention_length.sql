WITH results AS (
    SELECT programinstanceid, closure.programstageinstanceid, 'TK_MH24' AS code,
           closure.executiondate::DATE - intake.executiondate::DATE AS result,
           greatest(intake.lastupdated, closure.lastupdated) AS stamp
    FROM {{intakes}} AS intake JOIN {{closures}} AS closure USING (programinstanceid)
    WHERE result IS NOT NULL
)
SELECT * FROM {{computed_changes}}
