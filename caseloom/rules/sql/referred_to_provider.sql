WITH searches (code, searched, wanted) AS (VALUES ('TK_MH77', 'TK_MH61', '2.1')),
results AS (SELECT *, matches > 0 AS result FROM {{match_counts}})
SELECT * FROM {{computed_changes}}
