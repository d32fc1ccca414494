-- The stamps are those of a single batch; further batches would move some of them.
WITH processed AS {{individual_cases}}
SELECT programinstanceid, programstageinstanceid, dataelementid, value, lastupdated FROM {{refreshed_values}}
