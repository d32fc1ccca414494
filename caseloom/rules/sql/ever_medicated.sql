WITH searches (code, searched, wanted) AS (VALUES ('TK_MH72', 'TK_MH17', 'true')),
results AS (SELECT *, matches > 0 AS result FROM {{match_counts}})
SELECT * FROM {{computed_changes}}
