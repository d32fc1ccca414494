WITH searches (code, searched, wanted) AS (VALUES ('TK_MH73', 'TK_MH61', NULL::VARCHAR)),
results AS (SELECT *, matches > 0 AS result FROM {{match_counts}})
SELECT * FROM {{computed_changes}}
