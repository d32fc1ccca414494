WITH live_closures AS (FROM {{visits}} WHERE stage_uid = 'IndClosure1' AND live),
inputs AS (
    FROM (SELECT programinstanceid, programstageinstanceid FROM live_closures)
    LEFT JOIN {{entries}} USING (programstageinstanceid)
)
SELECT programstageinstanceid, (created::DATE - executiondate::DATE)::INTEGER AS entry_days, session_mode, outcome
FROM live_closures JOIN {{classified}} USING (programstageinstanceid)
