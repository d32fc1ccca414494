SELECT programinstanceid, programstageinstanceid, stage_lastupdated FROM {{stage_events}} WHERE live
