-- The enrollments in individual care that own an event which either feed changes, before or after the change.
SELECT DISTINCT programinstanceid
FROM (FROM programstageinstance UNION ALL BY NAME FROM {{merge_events}})
JOIN {{individual_cases}} USING (programinstanceid)
WHERE programstageinstanceid IN (SELECT programstageinstanceid FROM event_feed)
   OR programstageinstanceid IN (SELECT programstageinstanceid FROM value_feed WHERE op IN ('upsert', 'delete'))
