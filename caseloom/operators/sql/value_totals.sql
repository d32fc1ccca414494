SELECT programinstanceid, code, count(programstageinstanceid) AS value_rows, count(amount) AS numbers,
       sum(amount)::DECIMAL(28, 6) AS total, max(amount) AS highest, max(lastupdated) AS lastupdated
FROM (SELECT programinstanceid, unnest(['TK_MH12', 'TK_MH13', 'TK_MH67']) AS code FROM programinstance)
LEFT JOIN {{consultation_readings}} USING (programinstanceid, code)
GROUP BY ALL
