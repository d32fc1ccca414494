SELECT programinstanceid, programstageinstanceid, value, lastupdated, lastupdated AS event_lastupdated,
       1::BIGINT AS logged_runs
FROM {{number_events}} SEMI JOIN {{changed_enrollments}} USING (programinstanceid)
