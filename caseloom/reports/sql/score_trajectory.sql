WITH scored AS (
    SELECT visit.*, score FROM {{consultations}} AS visit JOIN {{consultation_wide}} USING (programstageinstanceid)
)
SELECT session_number, count(*) AS consultations, count(score) AS scored,
       sum(score)::DOUBLE / count(score) AS mean_score,
       sum(baseline - score)::DOUBLE / count(baseline - score) AS mean_gain
FROM scored
JOIN (SELECT programinstanceid, score AS baseline FROM scored WHERE from_start = 1) USING (programinstanceid)
GROUP BY session_number
