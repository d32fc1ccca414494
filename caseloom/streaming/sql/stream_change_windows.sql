SELECT minute_start, count(*) AS changes, count(DISTINCT programinstanceid) AS enrollments,
       count(*) FILTER (lastupdated IS NULL OR lastupdated <= minute_start) AS behind_cursor
FROM (SELECT DISTINCT *, date_trunc('minute', received) AS minute_start FROM event_feed)
GROUP BY minute_start
