-- Each case's first live first visit.
SELECT * FROM {{visits}} WHERE stage_uid = 'FirstVisit1' AND from_start = 1
