-- The live consultations.
SELECT * FROM {{visits}} WHERE stage_uid = 'IndConsult1' AND live
