-- The enrollments in individual care that a run from the default cursor processes.
SELECT * FROM {{individual_cases}}
WHERE programinstanceid IN (
    SELECT programinstanceid FROM programstageinstance WHERE lastupdated > TIMESTAMP '2000-01-01')
