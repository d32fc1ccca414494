WITH copies AS (
    SELECT programinstanceid, 'TK_MH14' AS code,
           visit.programstageinstanceid AS source_event, closure.programstageinstanceid AS target_event
    FROM {{consultations}} AS visit JOIN {{closures}} AS closure USING (programinstanceid)
    WHERE visit.from_end = 1
)
SELECT * FROM {{copied_changes}}
