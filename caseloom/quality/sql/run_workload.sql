SELECT run_time, previous_run, count(programinstanceid) AS changed_events,
       count(DISTINCT programinstanceid) AS enrollments
FROM (
    SELECT run_time, lag(run_time, 1, TIMESTAMP '2000-01-01') OVER (ORDER BY run_time) AS previous_run
    FROM (SELECT DISTINCT executiondate AS run_time FROM rule_executions WHERE executiondate IS NOT NULL)
)
LEFT JOIN (FROM programstageinstance JOIN {{individual_cases}} USING (programinstanceid))
    ON lastupdated > previous_run AND lastupdated <= run_time
GROUP BY ALL
