SELECT programinstanceid,
       coalesce(visit_count, 0) AS consultations,
       greatest(consultations - 1, 0) AS followups,
       (closure.executiondate::DATE - intake.executiondate::DATE)::INTEGER AS length_days,
       CASE WHEN length_days IS NULL THEN NULL WHEN followups = 0 THEN 0 ELSE length_days / followups END
           AS mean_gap_days,
       coalesce(met, 0) AS face_to_face, coalesce(called, 0) AS remote,
       coalesce(on_medication, 0) > 0 AS medicated, coalesce(referrals, 0) > 0 AS referred
FROM {{closures}} AS closure
JOIN {{individual_cases}} USING (programinstanceid)
LEFT JOIN {{intakes}} AS intake USING (programinstanceid)
LEFT JOIN (SELECT programinstanceid, count(*) AS visit_count FROM {{consultations}} GROUP BY ALL)
    USING (programinstanceid)
LEFT JOIN (
    SELECT programinstanceid,
           count(*) FILTER (code = 'TK_MH53' AND value = 'true') AS met,
           count(*) FILTER (code = 'TK_MH53' AND value = 'false') AS called,
           count(*) FILTER (code = 'TK_MH17' AND value = 'true') AS on_medication,
           count(*) FILTER (code = 'TK_MH61') AS referrals
    FROM {{consultation_readings}} GROUP BY ALL
) USING (programinstanceid)
