-- The values of the enrollments in `processed` after all rules, with their events' stamps.
WITH changes AS MATERIALIZED {{pack_changes}}
SELECT programinstanceid, entry.*, event.lastupdated AS event_lastupdated
FROM {{applied_values}} AS entry
JOIN {{applied_events}} AS event USING (programstageinstanceid)
WHERE programinstanceid IN (SELECT programinstanceid FROM processed)
