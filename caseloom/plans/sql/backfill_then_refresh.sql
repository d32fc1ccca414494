WITH changes AS MATERIALIZED {{score_corrections}},
processed AS (SELECT programinstanceid, count(*) AS corrected FROM changes GROUP BY ALL),
corrected_values AS MATERIALIZED {{applied_values}},
refreshed AS (WITH trackedentitydatavalue AS (FROM corrected_values) FROM {{refreshed_values}}),
uncorrected AS (FROM {{pack_changes}} WHERE code = 'TK_MH21')
SELECT programinstanceid, programstageinstanceid, corrected,
       max(refreshed.value) FILTER (dataelement.code = 'TK_MH39') AS score_change,
       max(refreshed.value) FILTER (dataelement.code = 'TK_MH21') AS outcome,
       uncorrected.value AS outcome_uncorrected
FROM processed
JOIN uncorrected USING (programinstanceid)
JOIN refreshed USING (programinstanceid, programstageinstanceid)
JOIN dataelement USING (dataelementid)
GROUP BY ALL
