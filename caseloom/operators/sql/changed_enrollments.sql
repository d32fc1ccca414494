SELECT programinstanceid, {{run_cursor}} AS run_cursor,
       count(*) AS changed_events, max(lastupdated) AS latest_change
FROM programstageinstance JOIN {{individual_cases}} USING (programinstanceid)
WHERE lastupdated > {{run_cursor}}
GROUP BY programinstanceid
