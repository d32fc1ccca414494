WITH merged_events AS MATERIALIZED {{merge_events}},
merged_values AS MATERIALIZED {{merge_values}}
SELECT programinstanceid, programstageinstanceid, code, value, lastupdated
FROM (
    WITH programstageinstance AS (FROM merged_events), trackedentitydatavalue AS (FROM merged_values)
    FROM {{pack_changes}}
)
JOIN {{touched_cases}} USING (programinstanceid)
WHERE op = 'upsert' AND code NOT IN ('TK_MH21', 'TK_MH23')
