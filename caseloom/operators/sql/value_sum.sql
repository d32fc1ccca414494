SELECT programinstanceid, sum(whole)::BIGINT AS total, max(lastupdated) AS lastupdated
FROM programinstance LEFT JOIN (FROM {{consultation_readings}} WHERE code = 'TK_MH67') USING (programinstanceid)
GROUP BY ALL
