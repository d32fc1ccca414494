WITH results AS (
    SELECT *, 'TK_MH58' AS code, TIMESTAMP '2025-01-01' AS stamp,
           count(*) FILTER (stage_uid IN ('FirstVisit1', 'IndConsult1')) OVER (PARTITION BY programinstanceid) AS result
    FROM {{visits}}
    QUALIFY stage_uid = 'IndClosure1'
)
SELECT * FROM {{computed_changes}}
