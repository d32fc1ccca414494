SELECT programinstanceid, programstageinstanceid, event.lastupdated AS event_lastupdated,
       max(entry.lastupdated) AS due_lastupdated,
       count(entry.lastupdated) FILTER (event.lastupdated IS NULL OR event.lastupdated < entry.lastupdated)
           AS values_ahead
FROM programstageinstance AS event JOIN {{entries}} AS entry USING (programstageinstanceid)
GROUP BY ALL
HAVING values_ahead > 0
