-- Per case and code, the value on the first live closure that has such a row.
SELECT * FROM {{readings}}
WHERE stage_uid = 'IndClosure1' AND live
QUALIFY row_number() OVER (PARTITION BY programinstanceid, code ORDER BY from_start) = 1
