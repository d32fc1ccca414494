-- The change rows for the `result` and `stamp` in `results`. A null result deletes.
SELECT programinstanceid, programstageinstanceid, code,
       CASE WHEN result IS NULL THEN 'delete' ELSE 'upsert' END AS op,
       regexp_replace(result::VARCHAR, '\.0+$|(\.[0-9]*[1-9])0+$', '\1') AS value,
       CASE WHEN result IS NOT NULL THEN 'auto-generated' END AS storedby,
       CASE WHEN result IS NOT NULL THEN stamp END AS created,
       CASE WHEN result IS NOT NULL THEN stamp END AS lastupdated
FROM results
