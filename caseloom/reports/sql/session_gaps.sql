SELECT programinstanceid, programstageinstanceid,
       lag(programstageinstanceid) OVER course AS previous_event,
       (executiondate::DATE - lag(executiondate::DATE) OVER course)::INTEGER AS gap_days,
       (severity - lag(severity) OVER course)::DECIMAL(18, 6) AS severity_change,
       (executiondate::DATE - first(executiondate::DATE) OVER course)::INTEGER AS days_in_care
FROM {{consultation_wide}}
WHERE executiondate IS NOT NULL
WINDOW course AS (PARTITION BY programinstanceid ORDER BY executiondate, programstageinstanceid)
