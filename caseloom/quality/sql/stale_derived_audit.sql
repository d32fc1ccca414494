SELECT stage_uid, code,
       count(*) FILTER (effect = 'update' AND change.value = entry.value) AS matching,
       count(*) FILTER (effect = 'update' AND change.value IS DISTINCT FROM entry.value) AS differing,
       count(*) FILTER (effect = 'insert') AS missing,
       count(*) FILTER (effect = 'remove') AS surplus,
       count(*) FILTER (effect = 'none') AS rightly_absent
FROM {{rule_pack_changes}} AS change
JOIN {{visits}} USING (programstageinstanceid)
LEFT JOIN {{entries}} AS entry USING (programstageinstanceid, code)
GROUP BY ALL
