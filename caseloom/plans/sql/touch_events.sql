WITH changes AS (FROM value_feed)
SELECT programstageinstanceid, event.lastupdated AS old_lastupdated, raised.lastupdated,
       raised.lastupdated IS DISTINCT FROM event.lastupdated AS advanced
FROM programstageinstance AS event JOIN {{applied_events}} AS raised USING (programstageinstanceid)
