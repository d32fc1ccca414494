SELECT programinstanceid, (visit.executiondate::DATE - intake.executiondate::DATE)::INTEGER AS days,
       greatest(intake.lastupdated, visit.lastupdated) AS lastupdated
FROM {{intakes}} AS intake JOIN {{consultations}} AS visit USING (programinstanceid)
WHERE visit.from_start = 1 AND days IS NOT NULL
