WITH searches (code, searched, wanted) AS (VALUES ('TK_MH75', 'TK_MH53', 'true'), ('TK_MH74', 'TK_MH53', 'false')),
results AS (SELECT *, matches AS result FROM {{match_counts}})
SELECT * FROM {{computed_changes}}
