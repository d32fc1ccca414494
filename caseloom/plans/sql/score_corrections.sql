-- The upserts of the one-off correction.
WITH results AS (
    SELECT *, 'TK_MH12' AS code, score AS result, lastupdated AS stamp
    FROM {{child_score_correction}} JOIN {{stamped_cases}} USING (programinstanceid)
    WHERE NOT EXISTS (FROM run_settings WHERE name = 'MHOS_correction')
)
SELECT * FROM {{computed_changes}}
