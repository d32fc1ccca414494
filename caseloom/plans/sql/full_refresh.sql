WITH targets AS (SELECT programinstanceid, programstageinstanceid FROM {{stage_events_all}}),
results AS (
    SELECT *, 'TK_MH52' AS code, TIMESTAMP '2025-01-01' AS stamp,
           count(*) FILTER (stage_uid = 'IndConsult1') OVER (PARTITION BY programinstanceid) AS result
    FROM {{visits}}
    QUALIFY stage_uid = 'IndClosure1'
),
changes AS (
    FROM targets JOIN {{only_diagnoses}} USING (programinstanceid)
    UNION ALL FROM {{computed_changes}}
    UNION ALL FROM {{count_to_all_events}}
    UNION ALL FROM {{days_to_all_events}}
),
kept AS (
    SELECT *, true AS is_stored FROM {{entries}} SEMI JOIN targets USING (programstageinstanceid)
    WHERE code IN ('TK_MH5', 'TK_MH24', 'TK_MH52', 'TK_MH58')
)
SELECT programstageinstanceid, code,
       CASE WHEN op IS NULL THEN kept.value ELSE changes.value END AS value,
       CASE WHEN is_stored THEN flag ELSE false END AS flag,
       CASE WHEN is_stored THEN kept.storedby ELSE changes.storedby END AS storedby,
       CASE WHEN is_stored THEN kept.created ELSE changes.created END AS created,
       CASE WHEN is_stored THEN kept.lastupdated ELSE changes.lastupdated END AS lastupdated
FROM kept FULL JOIN changes USING (programstageinstanceid, code)
