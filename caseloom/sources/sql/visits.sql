-- Every event with its stage's uid. Live events also get their place in the stage from either end, and
-- their session number.
SELECT *,
       CASE WHEN live THEN row_number() OVER (
           peers ORDER BY executiondate NULLS LAST, programstageinstanceid) END AS from_start,
       CASE WHEN live THEN row_number() OVER (
           peers ORDER BY executiondate DESC NULLS FIRST, programstageinstanceid DESC) END AS from_end,
       CASE WHEN live THEN rank() OVER (
           peers ORDER BY executiondate NULLS LAST, created NULLS LAST) END AS session_number
FROM (
    SELECT event.*, uid AS stage_uid, deleted IS FALSE AS live
    FROM programstageinstance AS event LEFT JOIN programstage USING (programstageid)
)
WINDOW peers AS (PARTITION BY programinstanceid, programstageid, live)
