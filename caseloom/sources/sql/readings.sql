-- Every value of a known event, with where that event stands in its case.
SELECT entry.*, programinstanceid, stage_uid, live, from_start, from_end
FROM {{entries}} AS entry JOIN {{visits}} USING (programstageinstanceid)
