-- Per first closure and `code` in `searches`: the consultation values of `searched` with the text `wanted`,
-- or with any text if that is null.
SELECT target.programinstanceid, target.programstageinstanceid, target.code,
       count(found.code) AS matches, max(found.lastupdated) AS stamp
FROM (SELECT * FROM {{closures}}, searches) AS target
LEFT JOIN {{consultation_readings}} AS found
    ON found.programinstanceid = target.programinstanceid AND found.code = searched
    AND (wanted IS NULL OR found.value = wanted)
GROUP BY ALL
