SELECT *
FROM (SELECT programinstanceid, programstageinstanceid FROM {{visits}} WHERE stage_uid = 'IndConsult1')
JOIN {{only_diagnoses}} USING (programinstanceid)
