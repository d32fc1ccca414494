-- Each case's first live closure.
SELECT * FROM {{visits}} WHERE stage_uid = 'IndClosure1' AND from_start = 1
