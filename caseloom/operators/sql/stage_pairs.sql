SELECT programinstanceid, intake.programstageinstanceid AS source_event,
       closure.programstageinstanceid AS target_event
FROM {{intakes}} AS intake JOIN {{closures}} AS closure USING (programinstanceid)
