SELECT programinstanceid, programstageinstanceid, dataelementid, code, value,
       CASE WHEN live THEN 'extra_closure' ELSE 'not_live' END AS reason
FROM {{readings}}
WHERE storedby = 'auto-generated'
  AND (stage_uid IN ('IndConsult1', 'IndClosure1') AND NOT live OR stage_uid = 'IndClosure1' AND from_start > 1)
