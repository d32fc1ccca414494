SELECT date_trunc('month', executiondate)::DATE AS cohort,
       count(*) AS admitted,
       count(*) FILTER (visit_count >= 1) AS started,
       count(*) FILTER (visit_count >= 2) AS returned,
       count(*) FILTER (programinstanceid IN (SELECT programinstanceid FROM {{closures}})) AS closed,
       median(coalesce(visit_count, 0)) AS median_consultations
FROM {{intakes}}
JOIN {{individual_cases}} USING (programinstanceid)
LEFT JOIN (SELECT programinstanceid, count(*) AS visit_count FROM {{consultations}} GROUP BY ALL)
    USING (programinstanceid)
WHERE executiondate IS NOT NULL
GROUP BY cohort
