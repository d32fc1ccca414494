SELECT programinstanceid, programstageinstanceid, executiondate, value, score.lastupdated
FROM {{consultations}}
JOIN {{individual_cases}} USING (programinstanceid)
LEFT JOIN (FROM {{entries}} WHERE code = 'TK_MH12') AS score USING (programstageinstanceid)
WHERE programinstanceid IN (
    SELECT programinstanceid FROM programstageinstance WHERE lastupdated > TIMESTAMP '2024-07-01')
