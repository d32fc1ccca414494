WITH recorded AS {{consultation_readings}},
results AS (
    SELECT programinstanceid, target.programstageinstanceid, written AS code,
           opening.amount - ending.amount AS result, greatest(opening.lastupdated, ending.lastupdated) AS stamp
    FROM (
        SELECT *, unnest(['TK_MH13', 'TK_MH12']) AS code, unnest(['TK_MH38', 'TK_MH39']) AS written
        FROM {{closures}} SEMI JOIN {{consultations}} USING (programinstanceid)
    ) AS target
    LEFT JOIN (FROM recorded WHERE from_start = 1) AS opening USING (programinstanceid, code)
    LEFT JOIN (FROM recorded WHERE from_end = 1) AS ending USING (programinstanceid, code)
)
SELECT * FROM {{computed_changes}}
