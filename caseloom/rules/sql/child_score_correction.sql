WITH recorded AS {{entries}}
SELECT programinstanceid, programstageinstanceid, items.score AS item_sum,
       greatest(against.amount, 0)::DECIMAL(18, 6) AS subtracted,
       (item_sum - subtracted)::DECIMAL(18, 6) AS score,
       kept.amount AS stored_score,
       kept.amount IS DISTINCT FROM item_sum - subtracted AS differs,
       coalesce(against.lastupdated, TIMESTAMP '2025-01-01') AS lastupdated
FROM {{item_score}} AS items
SEMI JOIN (FROM recorded WHERE code = 'TK_MH36' AND whole < 15) USING (programstageinstanceid)
LEFT JOIN (FROM recorded WHERE code = 'TK_MH95') AS against USING (programstageinstanceid)
LEFT JOIN (FROM recorded WHERE code = 'TK_MH12') AS kept USING (programstageinstanceid)
