WITH results AS (
    SELECT programinstanceid, programstageinstanceid, 'TK_MH68' AS code, coalesce(added + 1, 2) AS result,
           CASE WHEN added IS NULL THEN visit_stamp + INTERVAL 100 MILLISECONDS ELSE value_stamp END AS stamp
    FROM {{closures}}
    LEFT JOIN (
        SELECT programinstanceid, sum(whole) AS added, max(lastupdated) AS value_stamp
        FROM {{consultation_readings}} WHERE code = 'TK_MH67' GROUP BY ALL
    ) USING (programinstanceid)
    LEFT JOIN (
        SELECT programinstanceid, max(lastupdated) AS visit_stamp FROM {{consultations}} GROUP BY ALL
    ) USING (programinstanceid)
)
SELECT * FROM {{computed_changes}}
