WITH spans AS (
    SELECT date_trunc('month', intake.executiondate)::DATE AS opening,
           CASE WHEN closure.executiondate IS NOT NULL
                THEN greatest(opening, date_trunc('month', closure.executiondate)::DATE) END AS closing
    FROM {{intakes}} AS intake
    JOIN {{individual_cases}} USING (programinstanceid)
    LEFT JOIN {{closures}} AS closure USING (programinstanceid)
    WHERE intake.executiondate IS NOT NULL
)
SELECT month_start,
       (SELECT count(*) FROM spans WHERE opening = month_start) AS opened,
       (SELECT count(*) FROM spans WHERE closing = month_start) AS closed,
       (SELECT count(*) FROM spans WHERE opening <= month_start AND (closing IS NULL OR closing > month_start))
           AS open_at_end
FROM (SELECT opening AS month_start FROM spans UNION SELECT closing FROM spans WHERE closing IS NOT NULL)
