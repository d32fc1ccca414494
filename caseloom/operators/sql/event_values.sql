SELECT programinstanceid, programstageinstanceid, stage_uid, executiondate, deleted,
       coalesce(data_values, []) AS data_values
FROM {{visits}}
LEFT JOIN (
    SELECT programstageinstanceid, list(struct_pack(code, value, lastupdated) ORDER BY code) AS data_values
    FROM {{entries}} WHERE code IS NOT NULL GROUP BY ALL
) USING (programstageinstanceid)
