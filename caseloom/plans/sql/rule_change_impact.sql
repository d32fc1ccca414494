-- The score change is the only rule that the outcome score feeds, apart from the condition at exit. So the old
-- version's is that of tables in which the ratings stand in for the scores, and its condition at exit follows anew.
WITH new_changes AS MATERIALIZED (FROM {{pack_changes}} SEMI JOIN {{stamped_cases}} USING (programinstanceid)),
rated_values AS (
    SELECT entry.* REPLACE ((SELECT dataelementid FROM dataelement WHERE code = 'TK_MH12') AS dataelementid)
    FROM trackedentitydatavalue AS entry SEMI JOIN (FROM dataelement WHERE code = 'TK_MH14') USING (dataelementid)
),
before_outcome AS MATERIALIZED (
    FROM new_changes WHERE code NOT IN ('TK_MH39', 'TK_MH21')
    UNION ALL
    FROM (WITH trackedentitydatavalue AS (FROM rated_values) FROM {{first_minus_last}})
    SEMI JOIN {{stamped_cases}} USING (programinstanceid)
    WHERE code = 'TK_MH39'
),
values_before_outcome AS MATERIALIZED (WITH changes AS (FROM before_outcome) FROM {{applied_values}}),
old_changes AS MATERIALIZED (
    FROM before_outcome
    UNION ALL
    FROM (WITH trackedentitydatavalue AS (FROM values_before_outcome) FROM {{condition_at_exit}})
    SEMI JOIN {{stamped_cases}} USING (programinstanceid)
),
old_values AS (WITH changes AS (FROM old_changes) SELECT *, true AS in_old FROM {{applied_values}}),
new_values AS (WITH changes AS (FROM new_changes) SELECT *, true AS in_new FROM {{applied_values}})
SELECT programinstanceid, programstageinstanceid, code,
       CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END AS effect,
       old_values.value AS old_value, new_values.value AS new_value
FROM old_values
FULL JOIN new_values USING (programstageinstanceid, dataelementid)
JOIN programstageinstance USING (programstageinstanceid)
JOIN dataelement USING (dataelementid)
WHERE in_old IS DISTINCT FROM in_new OR old_values.value IS DISTINCT FROM new_values.value
