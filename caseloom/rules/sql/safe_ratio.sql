WITH fractions AS (
    SELECT programinstanceid, programstageinstanceid,
           max(amount) FILTER (code = 'TK_MH24') AS numerator,
           max(amount) FILTER (code = 'TK_MH52') AS denominator,
           max(entry.lastupdated) FILTER (code IN ('TK_MH24', 'TK_MH52')) AS stamp
    FROM {{closures}} LEFT JOIN {{entries}} AS entry USING (programstageinstanceid)
    GROUP BY ALL
),
results AS (SELECT *, 'TK_MH23' AS code FROM {{quotients}})
SELECT * FROM {{computed_changes}}
