SELECT * FROM (
    SELECT programinstanceid, programstageinstanceid, unnest([
        CASE WHEN programid IS NULL THEN 'unknown_enrollment' END,
        CASE WHEN stage_uid IS NULL THEN 'unknown_stage' END,
        CASE WHEN deleted IS NULL THEN 'null_deleted' END,
        CASE WHEN lastupdated IS NULL THEN 'no_stamp' END,
        CASE WHEN live AND executiondate IS NULL THEN 'undated' END,
        CASE WHEN stage_uid IN ('FirstVisit1', 'IndClosure1') AND from_start > 1 THEN 'extra_event' END,
        CASE WHEN live AND stage_uid IN ('IndConsult1', 'IndClosure1') AND executiondate::DATE < opened
             THEN 'before_first_visit' END,
        CASE WHEN live AND stage_uid = 'IndConsult1' AND executiondate::DATE > closed THEN 'after_closure' END
    ]) AS problem
    FROM {{visits}}
    LEFT JOIN programinstance USING (programinstanceid)
    LEFT JOIN (SELECT programinstanceid, executiondate::DATE AS opened FROM {{intakes}}) USING (programinstanceid)
    LEFT JOIN (SELECT programinstanceid, executiondate::DATE AS closed FROM {{closures}}) USING (programinstanceid)
)
WHERE problem IS NOT NULL
