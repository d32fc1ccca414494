SELECT month_start, count(*) AS consultations,
       count(DISTINCT programinstanceid) AS cases,
       count(DISTINCT programinstanceid) FILTER (executiondate = first_date) AS new_cases,
       count(*) FILTER (face_to_face) AS face_to_face,
       count(*) FILTER (NOT face_to_face) AS remote,
       count(DISTINCT programinstanceid) FILTER (medicated) AS medicated_cases
FROM (
    SELECT *, date_trunc('month', executiondate)::DATE AS month_start,
           min(executiondate) OVER (PARTITION BY programinstanceid) AS first_date
    FROM {{consultation_wide}} JOIN {{individual_cases}} USING (programinstanceid)
    WHERE executiondate IS NOT NULL
)
GROUP BY month_start
