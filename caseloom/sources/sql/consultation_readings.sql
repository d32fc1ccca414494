-- The values of live consultations.
SELECT * FROM {{readings}} WHERE stage_uid = 'IndConsult1' AND live
