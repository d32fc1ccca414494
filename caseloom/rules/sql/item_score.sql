SELECT programinstanceid, programstageinstanceid, greatest(sum(amount), 0)::DECIMAL(18, 6) AS score,
       coalesce(max(item.lastupdated), TIMESTAMP '2025-01-01') AS lastupdated
FROM {{visits}}
LEFT JOIN (
    FROM {{entries}} WHERE code IN (SELECT 'TK_MH' || range FROM range(87, 101) WHERE range <> 95)
) AS item USING (programstageinstanceid)
WHERE stage_uid = 'IndConsult1'
GROUP BY ALL
