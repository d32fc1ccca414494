WITH changes AS {{value_changes}},
versions AS (
    SELECT DISTINCT programstageinstanceid, dataelementid, 0::BIGINT AS version, 'stored' AS op, value, storedby,
           NULL::TIMESTAMP AS valid_from
    FROM trackedentitydatavalue SEMI JOIN changes USING (programstageinstanceid, dataelementid)
    UNION ALL
    SELECT programstageinstanceid, dataelementid,
           row_number() OVER (PARTITION BY programstageinstanceid, dataelementid ORDER BY changeid),
           op, CASE WHEN op = 'upsert' THEN value END, storedby, received
    FROM changes
)
SELECT *, lead(valid_from) OVER (PARTITION BY programstageinstanceid, dataelementid ORDER BY version) AS valid_to
FROM versions
