WITH current_events AS MATERIALIZED (SELECT * EXCLUDE (origin) FROM {{merge_events}}),
requests AS (
    SELECT 'one' AS request, arg_max(programinstanceid, changeid) AS programinstanceid FROM event_feed
    UNION ALL
    SELECT 'due', programinstanceid
    FROM (WITH programstageinstance AS (FROM current_events) FROM {{changed_enrollments}})
),
lists AS (
    SELECT programstageinstanceid,
           list(struct_pack(dataelementid, value, flag, storedby, created, lastupdated)
                ORDER BY dataelementid) AS entries
    FROM {{merge_values}}
    GROUP BY ALL
)
SELECT request, programinstanceid, programstageinstanceid, programstageid, executiondate, created, lastupdated, deleted,
       coalesce(entries, []) AS data_values
FROM requests JOIN current_events USING (programinstanceid) LEFT JOIN lists USING (programstageinstanceid)
