-- The change rows that take each code in `copies` from its `source_event` to its `target_event`.
SELECT programinstanceid, target_event AS programstageinstanceid, copies.code,
       CASE WHEN value IS NULL THEN 'delete' ELSE 'upsert' END AS op, value, storedby, created, lastupdated
FROM copies
LEFT JOIN {{entries}} AS entry
    ON entry.programstageinstanceid = source_event AND entry.code = copies.code AND value IS NOT NULL
