SELECT programinstanceid, max(executiondate::DATE) AS last_seen,
       (DATE '2024-11-01' - last_seen)::INTEGER AS days_since, count(*) AS contacts
FROM {{visits}}
JOIN {{individual_cases}} USING (programinstanceid)
ANTI JOIN {{closures}} USING (programinstanceid)
WHERE live AND stage_uid IN ('FirstVisit1', 'IndConsult1') AND executiondate::DATE <= DATE '2024-11-01'
GROUP BY programinstanceid
HAVING days_since > 60
