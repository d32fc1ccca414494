-- The changes of all rules of individual care, for every enrollment. The tables are rebuilt wherever a rule
-- could read what the ones before it wrote.
WITH
changes_1 AS MATERIALIZED (FROM {{copy_first}} UNION ALL FROM {{copy_last}}),
events_1 AS MATERIALIZED (WITH changes AS (FROM changes_1) FROM {{applied_events}}),
changes_2 AS MATERIALIZED (
    WITH programstageinstance AS (FROM events_1)
    FROM changes_1
    UNION ALL FROM {{intervention_length}}
    UNION ALL FROM {{first_minus_last}}
    UNION ALL FROM {{save_event_count}}
),
values_2 AS MATERIALIZED (WITH changes AS (FROM changes_2) FROM {{applied_values}}),
changes_3 AS MATERIALIZED (
    WITH trackedentitydatavalue AS (FROM values_2)
    FROM changes_2 UNION ALL FROM {{followup_count}}
),
values_3 AS MATERIALIZED (WITH changes AS (FROM changes_3) FROM {{applied_values}}),
changes_4 AS MATERIALIZED (
    WITH trackedentitydatavalue AS (FROM values_3)
    FROM changes_3 UNION ALL FROM {{safe_ratio}} UNION ALL FROM {{consultations_by_type}}
),
values_4 AS MATERIALIZED (WITH changes AS (FROM changes_4) FROM {{applied_values}}),
changes_5 AS MATERIALIZED (
    WITH trackedentitydatavalue AS (FROM values_4)
    FROM changes_4
    UNION ALL FROM {{session_mode}}
    UNION ALL FROM {{ever_medicated}}
    UNION ALL FROM {{ever_referred}}
    UNION ALL FROM {{number_events}}
),
values_5 AS MATERIALIZED (WITH changes AS (FROM changes_5) FROM {{applied_values}}),
events_5 AS MATERIALIZED (WITH changes AS (FROM changes_5) FROM {{applied_events}})
SELECT * FROM (
    WITH trackedentitydatavalue AS (FROM values_5), programstageinstance AS (FROM events_5)
    FROM changes_5
    UNION ALL FROM {{referred_to_provider}}
    UNION ALL FROM {{total_beneficiaries}}
    UNION ALL FROM {{condition_at_exit}}
)
