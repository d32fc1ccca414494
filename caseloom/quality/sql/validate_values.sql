SELECT * FROM (
    SELECT programstageinstanceid, dataelementid, unnest([
        CASE WHEN programstageinstanceid NOT IN (SELECT programstageinstanceid FROM programstageinstance)
             THEN 'unknown_event' END,
        CASE WHEN dataelementid NOT IN (SELECT dataelementid FROM dataelement) THEN 'unknown_element' END,
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN code IN ('TK_MH36', 'TK_MH58', 'TK_MH67') AND value IS NOT NULL AND whole IS NULL
             THEN 'bad_integer' END,
        CASE WHEN regexp_full_match(code, 'TK_MH(1[2-4]|24|39|52|8[7-9]|9[0-9]|100)')
                  AND value IS NOT NULL AND amount IS NULL THEN 'bad_number' END,
        CASE WHEN code IN ('TK_MH17', 'TK_MH53') AND value NOT IN ('true', 'false') THEN 'bad_boolean' END
    ]) AS problem, value
    FROM {{entries}}
    JOIN (SELECT programstageinstanceid, dataelementid, count(*) AS copies FROM trackedentitydatavalue GROUP BY ALL)
        USING (programstageinstanceid, dataelementid)
)
WHERE problem IS NOT NULL
