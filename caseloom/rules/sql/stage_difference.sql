WITH results AS (
    SELECT programinstanceid, target_event AS programstageinstanceid, 'TK_MH38' AS code,
           max(amount) FILTER (stage_uid = 'FirstVisit1') - max(amount) FILTER (stage_uid = 'IndClosure1') AS result,
           max(lastupdated) AS stamp
    FROM {{stage_pairs}}
    LEFT JOIN (
        FROM {{readings}} WHERE code = 'TK_MH13' AND stage_uid IN ('FirstVisit1', 'IndClosure1')
    ) USING (programinstanceid)
    GROUP BY programinstanceid, target_event
    HAVING count(stage_uid) = count(DISTINCT stage_uid)
)
SELECT * FROM {{computed_changes}}
