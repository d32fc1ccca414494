-- Each first closure, classified by the values on its case's live closures.
WITH inputs AS (
    SELECT programinstanceid, closure.programstageinstanceid, code, value, amount, whole, reading.lastupdated
    FROM {{closures}} AS closure LEFT JOIN {{closure_readings}} AS reading USING (programinstanceid)
)
SELECT * FROM {{classified}}
