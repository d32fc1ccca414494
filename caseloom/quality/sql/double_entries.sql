SELECT programinstanceid, programstageinstanceid,
       min(programstageinstanceid) OVER alike AS original_event,
       executiondate::DATE AS visit_date,
       count(*) OVER alike AS group_size
FROM {{consultations}}
JOIN (
    SELECT programstageinstanceid, list(struct_pack(dataelementid, value) ORDER BY dataelementid) AS content
    FROM {{entries}} WHERE storedby IS DISTINCT FROM 'auto-generated' GROUP BY ALL
) USING (programstageinstanceid)
WHERE executiondate IS NOT NULL
WINDOW alike AS (PARTITION BY programinstanceid, executiondate::DATE, content)
QUALIFY programstageinstanceid > original_event
