WITH merged_events AS MATERIALIZED {{merge_events}},
merged_values AS MATERIALIZED {{merge_values}},
processed AS {{touched_cases}}
SELECT * FROM (
    WITH programstageinstance AS (FROM merged_events), trackedentitydatavalue AS (FROM merged_values)
    FROM {{refreshed_values}}
)
