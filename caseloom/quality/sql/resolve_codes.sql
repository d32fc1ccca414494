WITH wanted AS (
    SELECT 'program' AS kind, 'IndivCare01' AS name
    UNION ALL SELECT 'stage', unnest(['FirstVisit1', 'IndConsult1', 'IndClosure1'])
    UNION ALL SELECT 'element', 'TK_MH' || unnest(
        [1, 5, 6] || range(10, 15) || [17, 21, 23, 24, 36, 38, 39, 52, 53, 54, 58, 61, 67, 68]
        || range(72, 78) || range(87, 101))
),
known AS (
    SELECT 'program' AS kind, uid AS name, programid AS id FROM programs
    UNION ALL SELECT 'stage', uid, programstageid FROM programstage
    UNION ALL SELECT 'element', code, dataelementid FROM dataelement
),
carriers AS (
    SELECT 'program' AS kind, programid AS id FROM programinstance
    UNION ALL SELECT 'stage', programstageid FROM programstageinstance
    UNION ALL SELECT 'element', dataelementid FROM {{entries}}
)
SELECT kind, name, known.id, count(carriers.id) AS uses
FROM wanted LEFT JOIN known USING (kind, name) LEFT JOIN carriers USING (kind, id)
GROUP BY ALL
