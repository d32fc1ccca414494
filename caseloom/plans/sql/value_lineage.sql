-- No rule of individual care writes a field that an earlier one reads, so the final table has all the sources.
WITH changes AS MATERIALIZED (FROM {{rule_pack_changes}}),
upserts AS (FROM changes WHERE op = 'upsert'),
final_values AS MATERIALIZED {{applied_values}},
candidates AS (
    WITH trackedentitydatavalue AS (FROM final_values)
    SELECT *, row_number() OVER (PARTITION BY programinstanceid, stage_uid, code ORDER BY from_start) AS place
    FROM {{readings}} WHERE live
),
inputs (code, source_stage, source_code, choice) AS (VALUES
    ('TK_MH1', 'FirstVisit1', 'TK_MH1', 'first'), ('TK_MH5', 'FirstVisit1', 'TK_MH5', 'first'),
    ('TK_MH6', 'FirstVisit1', 'TK_MH6', 'first'), ('TK_MH10', 'IndConsult1', 'TK_MH10', 'first'),
    ('TK_MH11', 'IndConsult1', 'TK_MH11', 'first'), ('TK_MH13', 'IndConsult1', 'TK_MH13', 'first'),
    ('TK_MH61', 'IndConsult1', 'TK_MH61', 'first'), ('TK_MH14', 'IndConsult1', 'TK_MH14', 'last'),
    ('TK_MH38', 'IndConsult1', 'TK_MH13', 'both ends'), ('TK_MH39', 'IndConsult1', 'TK_MH12', 'both ends'),
    ('TK_MH52', 'IndClosure1', 'TK_MH58', 'first'),
    ('TK_MH23', 'IndClosure1', 'TK_MH24', 'first'), ('TK_MH23', 'IndClosure1', 'TK_MH52', 'first'),
    ('TK_MH75', 'IndConsult1', 'TK_MH53', 'true'), ('TK_MH74', 'IndConsult1', 'TK_MH53', 'false'),
    ('TK_MH54', 'IndClosure1', 'TK_MH75', 'earliest'), ('TK_MH54', 'IndClosure1', 'TK_MH74', 'earliest'),
    ('TK_MH72', 'IndConsult1', 'TK_MH17', 'true'), ('TK_MH77', 'IndConsult1', 'TK_MH61', '2.1'),
    ('TK_MH73', 'IndConsult1', 'TK_MH61', 'all'), ('TK_MH68', 'IndConsult1', 'TK_MH67', 'all'),
    ('TK_MH21', 'IndConsult1', 'TK_MH12', 'all'),
    ('TK_MH21', 'IndClosure1', 'TK_MH14', 'earliest'), ('TK_MH21', 'IndClosure1', 'TK_MH39', 'earliest'),
    ('TK_MH21', 'IndClosure1', 'TK_MH36', 'earliest'), ('TK_MH21', 'IndClosure1', 'TK_MH58', 'earliest')
)
SELECT result.programinstanceid, result.programstageinstanceid, result.code, result.value,
       source.programstageinstanceid AS source_event, source_code, source.value AS source_value,
       CASE WHEN earlier.code IS NULL THEN 'stored' ELSE 'derived' END AS source_origin
FROM upserts AS result
JOIN inputs ON inputs.code = result.code
JOIN candidates AS source
    ON source.programinstanceid = result.programinstanceid AND stage_uid = source_stage AND source.code = source_code
LEFT JOIN upserts AS earlier
    ON earlier.programstageinstanceid = source.programstageinstanceid AND earlier.code = source_code
WHERE CASE choice WHEN 'first' THEN from_start = 1 WHEN 'last' THEN from_end = 1
                  WHEN 'both ends' THEN 1 IN (from_start, from_end) WHEN 'earliest' THEN place = 1
                  WHEN 'all' THEN true ELSE source.value = choice END
