SELECT programinstanceid, count(value) AS value_rows, max(lastupdated) AS lastupdated
FROM programinstance
LEFT JOIN (FROM {{consultation_readings}} WHERE code = 'TK_MH17' AND value = 'true') USING (programinstanceid)
GROUP BY ALL
