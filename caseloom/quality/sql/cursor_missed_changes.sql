WITH merged AS {{merge_events}},
arrivals AS (
    SELECT programstageinstanceid, received, changeid AS event_change FROM event_feed
    UNION ALL BY NAME
    SELECT programstageinstanceid, received, changeid AS value_change FROM {{value_changes}}
)
SELECT programinstanceid, count(DISTINCT event_change) AS event_changes,
       count(DISTINCT value_change) AS value_changes, max(received) AS last_received
FROM merged
JOIN arrivals USING (programstageinstanceid)
JOIN {{individual_cases}} USING (programinstanceid)
WHERE programinstanceid NOT IN (SELECT programinstanceid FROM merged WHERE lastupdated > {{run_cursor}})
GROUP BY ALL
