"""Queries that use the registered SQL functions. Each takes a folder of tracker tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE as CARE
from caseloom.functions.literals import literal
from caseloom.functions.registry import (
    register_scalar_functions,
    register_table_functions,
)
from caseloom.operators.events import stage_events
from caseloom.operators.values import with_values
from caseloom.runtime.skew import HotKeys
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.store import open_tracker

# Salt the join key to spread a skewed enrollment's closures across several tasks.
_CLASSIFY_CLOSURES_SQL = """
    WITH top_scores AS (
        SELECT programinstanceid, max(as_number(score)) AS top_score FROM {{consultations}} GROUP BY programinstanceid
    )
    SELECT programstageinstanceid,
           calendar_days(executiondate, created) AS entry_days,
           session_mode(face_to_face, remote) AS session_mode,
           exit_outcome(
               top_score, as_number(rating), as_number(score_change), as_integer(age), as_number(visits)
           ) AS outcome
    FROM (SELECT *, {salt} AS salt FROM {{closures}})
    LEFT JOIN (SELECT *, {all_salts} AS salt FROM top_scores) USING (programinstanceid, salt)
"""


def sql_scalar_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute entry lag in days, session mode and outcome from the stored values of each non-deleted closure."""
    register_scalar_functions(spark)
    tracker = open_tracker(spark, folder)
    consultations_df = with_values(
        tracker, stage_events(tracker, CARE.consultation), score=(mh.SCORE, "value")
    )
    closures_df = with_values(
        tracker,
        stage_events(tracker, CARE.closure),
        face_to_face=(mh.FACE_TO_FACE_COUNT, "value"),
        remote=(mh.REMOTE_COUNT, "value"),
        rating=(mh.IMPROVEMENT, "value"),
        score_change=(mh.SCORE_CHANGE, "value"),
        age=(mh.AGE, "value"),
        visits=(mh.CONSULTATION_COUNT, "value"),
    )
    hot_keys = HotKeys.find(stage_events(tracker, CARE.closure), [ENROLLMENT])
    query = _CLASSIFY_CLOSURES_SQL.format(
        salt=hot_keys.salt(EVENT), all_salts=hot_keys.all_salts
    )
    return spark.sql(query, consultations=consultations_df, closures=closures_df)


def sql_table_functions(
    spark: SparkSession, folder: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return non-deleted consultations and their outcome scores for cases changed after ``since``."""
    tracker = open_tracker(spark, folder)
    register_table_functions(tracker)
    consultation_uid = literal(CARE.consultation)
    hot_keys = tracker.hot_enrollments
    changed_enrollments_sql = (
        f"changed_enrollments({literal(CARE.program)}, {literal(since)})"
    )
    return spark.sql(f"""
        SELECT visit.programinstanceid, programstageinstanceid, executiondate, value, score.lastupdated
        FROM (SELECT *, {hot_keys.salt(EVENT)} AS salt FROM stage_events({consultation_uid})) AS visit
        SEMI JOIN (SELECT *, {hot_keys.all_salts} AS salt FROM {changed_enrollments_sql}) USING (programinstanceid, salt)
        LEFT JOIN stage_values(array({consultation_uid}), {literal(mh.SCORE)}) AS score
            USING (programstageinstanceid)
    """)


def sql_case_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each case: first and last consultation, first severity, last rating, visits and new beneficiaries."""
    register_table_functions(open_tracker(spark, folder))
    consultation_uid = literal(CARE.consultation)
    return spark.sql(f"""
        SELECT programinstanceid,
               opening.programstageinstanceid AS first_event, ending.programstageinstanceid AS last_event,
               severity.value AS first_severity, rating.value AS last_rating,
               visits.events AS visits, visits.lastupdated AS visits_lastupdated,
               served.total AS beneficiaries, served.lastupdated AS beneficiaries_lastupdated
        FROM event_count(array({literal(CARE.first_visit)}, {consultation_uid})) AS visits
        JOIN value_sum({consultation_uid}, {literal(mh.NEW_BENEFICIARIES)}) AS served USING (programinstanceid)
        LEFT JOIN first_event({consultation_uid}) AS opening USING (programinstanceid)
        LEFT JOIN last_event({consultation_uid}) AS ending USING (programinstanceid)
        LEFT JOIN first_event_value({consultation_uid}, {literal(mh.SEVERITY)}) AS severity USING (programinstanceid)
        LEFT JOIN last_event_value({consultation_uid}, {literal(mh.IMPROVEMENT)}) AS rating USING (programinstanceid)
    """)
