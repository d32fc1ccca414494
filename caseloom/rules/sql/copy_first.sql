WITH copies AS (
    SELECT programinstanceid, unnest(['TK_MH5', 'TK_MH6', 'TK_MH1']) AS code, source_event, target_event
    FROM {{stage_pairs}}
    UNION ALL
    SELECT programinstanceid, unnest(['TK_MH11', 'TK_MH10', 'TK_MH13', 'TK_MH61']),
           visit.programstageinstanceid, intake.programstageinstanceid
    FROM {{consultations}} AS visit JOIN {{intakes}} AS intake USING (programinstanceid)
    WHERE visit.from_start = 1
)
SELECT * FROM {{copied_changes}}
