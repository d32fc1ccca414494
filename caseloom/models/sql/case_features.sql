-- For each case with a live consultation: what the models learn from, and what they predict.
WITH recorded AS {{consultation_readings}}
SELECT programinstanceid,
       coalesce(rated_severity, 'unknown') AS severity,
       coalesce(medication = 'true', false) AS medicated,
       coalesce(in_person = 'false', false) AS remote,
       closure.live IS NOT NULL AS closed,
       consultations,
       CASE WHEN closure.executiondate >= TIMESTAMP '2024-01-01' THEN 'test' ELSE 'train' END AS split,
       final_rating < 4 AS improved
FROM (SELECT programinstanceid, count(*) AS consultations FROM {{consultations}} GROUP BY ALL)
LEFT JOIN {{closures}} AS closure USING (programinstanceid)
LEFT JOIN (
    SELECT programinstanceid,
           max(value) FILTER (from_start = 1 AND code = 'TK_MH13' AND regexp_full_match(value, '[1-7]'))
               AS rated_severity,
           max(value) FILTER (from_start = 1 AND code = 'TK_MH17') AS medication,
           max(value) FILTER (from_start = 1 AND code = 'TK_MH53') AS in_person,
           max(whole) FILTER (from_end = 1 AND code = 'TK_MH14' AND regexp_full_match(value, '[1-7]')) AS final_rating
    FROM recorded GROUP BY ALL
) USING (programinstanceid)
