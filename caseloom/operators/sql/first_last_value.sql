WITH coded AS (FROM {{consultation_readings}} WHERE code IS NOT NULL)
SELECT programinstanceid, code,
       opening.value AS baseline, opening.lastupdated AS baseline_lastupdated,
       ending.value AS endline, ending.lastupdated AS endline_lastupdated
FROM (FROM coded WHERE from_start = 1) AS opening
FULL JOIN (FROM coded WHERE from_end = 1) AS ending USING (programinstanceid, code)
