WITH derived AS MATERIALIZED {{derive_all}},
closed AS (
    SELECT programinstanceid,
           coalesce(max(value) FILTER (code = 'TK_MH5'), '(none)') AS diagnosis,
           max(whole) FILTER (code = 'TK_MH36') AS age,
           max(value) FILTER (code = 'TK_MH21') AS outcome
    FROM {{closures}}
    JOIN {{stamped_cases}} USING (programinstanceid)
    JOIN (WITH trackedentitydatavalue AS (FROM derived) FROM {{entries}}) USING (programstageinstanceid)
    GROUP BY ALL
)
SELECT diagnosis, CASE WHEN age < 15 THEN 'child' WHEN age >= 15 THEN 'adult' ELSE 'unknown' END AS age_group,
       count(*) AS cases,
       count(*) FILTER (outcome = '1') AS not_improved,
       count(*) FILTER (outcome = '2') AS improved,
       count(*) FILTER (outcome = '3') AS undetermined,
       improved / nullif(improved + not_improved, 0) AS improved_share
FROM closed
GROUP BY diagnosis, age_group
