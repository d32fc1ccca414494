SELECT programinstanceid, programstageinstanceid, executiondate,
       max(value) FILTER (code = 'TK_MH10') AS consultation_type,
       max(value) FILTER (code = 'TK_MH11') AS intervention_type,
       max(value) FILTER (code = 'TK_MH61') AS referral,
       max(amount) FILTER (code = 'TK_MH12') AS score,
       max(amount) FILTER (code = 'TK_MH13') AS severity,
       max(amount) FILTER (code = 'TK_MH14') AS improvement,
       max(whole::INTEGER) FILTER (code = 'TK_MH36') AS age,
       max(whole::INTEGER) FILTER (code = 'TK_MH67') AS new_beneficiaries,
       max(value = 'true') FILTER (code = 'TK_MH17' AND value IN ('true', 'false')) AS medicated,
       max(value = 'true') FILTER (code = 'TK_MH53' AND value IN ('true', 'false')) AS face_to_face
FROM {{consultations}} LEFT JOIN {{entries}} USING (programstageinstanceid)
GROUP BY ALL
