SELECT * FROM programstageinstance
WHERE programstageinstanceid IN (SELECT programstageinstanceid FROM {{consultations}} WHERE from_start = 1)
