WITH results AS (
    SELECT programinstanceid, programstageinstanceid, 'TK_MH52' AS code,
           greatest(whole - 1, 0) AS result, entry.lastupdated AS stamp
    FROM {{closures}} JOIN {{entries}} AS entry USING (programstageinstanceid)
    WHERE entry.code = 'TK_MH58'
)
SELECT * FROM {{computed_changes}}
