WITH results AS (
    SELECT *, 'TK_MH54' AS code, session_mode AS result, mode_stamp AS stamp FROM {{classified_closures}}
)
SELECT * FROM {{computed_changes}}
