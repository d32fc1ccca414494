-- A change is announced if the last event change up to a minute after it is at most a minute before it.
SELECT change.changeid, change.received, op, change.programstageinstanceid, dataelementid
FROM {{value_changes}} AS change
ASOF LEFT JOIN event_feed AS event
    ON event.programstageinstanceid = change.programstageinstanceid
    AND change.received + INTERVAL 60 SECONDS >= event.received
WHERE event.received IS NULL OR event.received < change.received - INTERVAL 60 SECONDS
