-- The rows of `inputs` with their session mode and exit outcome.
SELECT *,
       CASE WHEN face_to_face <> '0' AND remote <> '0' THEN '2'
            WHEN face_to_face <> '0' AND remote = '0' THEN '1'
            WHEN face_to_face = '0' AND remote <> '0' THEN '3' END AS session_mode,
       (change >= 4 AND age >= 15) OR (change >= 7 AND age < 15) AS gain,
       CASE WHEN visits = 1 THEN '3'
            WHEN top > 0 AND gain AND (rating IS NULL OR (rating >= 0 AND rating < 4)) THEN '2'
            WHEN top = 0 AND rating > 0 AND rating < 4 THEN '2'
            ELSE '1' END AS outcome
FROM (
    SELECT programinstanceid, programstageinstanceid,
           max(value) FILTER (code = 'TK_MH75') AS face_to_face,
           max(value) FILTER (code = 'TK_MH74') AS remote,
           max(amount) FILTER (code = 'TK_MH14') AS rating,
           max(amount) FILTER (code = 'TK_MH39') AS change,
           max(whole) FILTER (code = 'TK_MH36') AS age,
           max(amount) FILTER (code = 'TK_MH58') AS visits,
           max(lastupdated) FILTER (code IN ('TK_MH74', 'TK_MH75')) AS mode_stamp,
           max(lastupdated) FILTER (code IN ('TK_MH14', 'TK_MH39')) AS outcome_stamp
    FROM inputs GROUP BY ALL
)
LEFT JOIN (
    SELECT programinstanceid, max(amount) AS top FROM {{consultation_readings}} WHERE code = 'TK_MH12' GROUP BY ALL
) USING (programinstanceid)
