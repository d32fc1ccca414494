WITH results AS (
    SELECT *, 'TK_MH21' AS code, outcome AS result, outcome_stamp AS stamp FROM {{classified_closures}}
)
SELECT * FROM {{computed_changes}}
