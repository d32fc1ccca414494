-- The rules give the same values when they run again, so a second run is always the last.
WITH processed AS {{changed_enrollments}},
changes AS MATERIALIZED (FROM {{pack_changes}} SEMI JOIN processed USING (programinstanceid)),
first_run AS (
    SELECT 1 AS run, TIMESTAMP '2025-01-01' AS started, {{run_cursor}} AS run_cursor,
           (SELECT count(*) FROM processed) AS enrollments, count(*) AS values_changed
    FROM changes LEFT JOIN {{entries}} AS entry USING (programstageinstanceid, code)
    WHERE (op = 'upsert') = (dataelementid IS NULL) OR changes.value IS DISTINCT FROM entry.value
),
second_run AS (
    SELECT 2, started + INTERVAL 60 SECONDS, greatest(started, run_cursor) AS next_cursor,
           (SELECT count(DISTINCT programinstanceid)
            FROM {{applied_events}} JOIN {{individual_cases}} USING (programinstanceid)
            WHERE lastupdated > greatest(started, run_cursor)),
           0
    FROM first_run WHERE values_changed > 0
)
SELECT *, enrollments > 0 AS logged FROM (FROM first_run UNION ALL FROM second_run)
