"""Register the library's scalar and table-valued functions with Spark SQL.

These are SQL UDFs, which Spark inlines into the calling query; no Python runs on the executors.
"""

from pyspark.sql import SparkSession

from caseloom.functions import clinical, numbers, times
from caseloom.operators.events import VISIT_ORDER
from caseloom.schema import EVENTS
from caseloom.sources.tracker import Tracker

_DECIMAL_TYPE = "DECIMAL(18, 6)"

_SCALAR_FUNCTIONS = {
    "calendar_days(start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ) RETURNS INT": (
        times.days_between("start_time", "end_time")
    ),
    "session_mode(face_to_face STRING, remote STRING) RETURNS STRING": (
        clinical.session_mode("face_to_face", "remote")
    ),
    f"exit_outcome(top_score {_DECIMAL_TYPE}, rating {_DECIMAL_TYPE}, score_change {_DECIMAL_TYPE}, age INT, "
    f"consultations {_DECIMAL_TYPE}) RETURNS STRING": (
        clinical.exit_outcome(
            "top_score", "rating", "score_change", "age", "consultations"
        )
    ),
    f"as_number(entry STRING) RETURNS {_DECIMAL_TYPE}": numbers.number("entry"),
    "as_integer(entry STRING) RETURNS INT": numbers.integer("entry"),
}

_STAGE_EVENTS_TEMPLATE = """
    SELECT event.*
    FROM tracker_events AS event
    SEMI JOIN (SELECT programstageid AS id FROM tracker_stages WHERE {wanted}) ON programstageid = id
    WHERE NOT deleted"""
_SINGLE_STAGE_EVENTS_SQL = _STAGE_EVENTS_TEMPLATE.format(wanted="uid = stage_uid")
_MULTI_STAGE_EVENTS_SQL = _STAGE_EVENTS_TEMPLATE.format(
    wanted="array_contains(stage_uids, uid)"
)
# Use an aggregate instead of a window so that skewed enrollments benefit from map-side partial aggregation.
_BOUNDARY_EVENT_TEMPLATE = f"""
    SELECT event.*
    FROM (
        SELECT {{pick}}(struct({", ".join(EVENTS.columns)}), {VISIT_ORDER}) AS event
        FROM ({_SINGLE_STAGE_EVENTS_SQL}) GROUP BY programinstanceid
    )"""
_FIRST_EVENT = _BOUNDARY_EVENT_TEMPLATE.format(pick="min_by")
_LAST_EVENT = _BOUNDARY_EVENT_TEMPLATE.format(pick="max_by")
_EVENT_VALUES_TEMPLATE = """
    SELECT programinstanceid, entry.*
    FROM (
        SELECT DISTINCT stored.*
        FROM tracker_values AS stored
        SEMI JOIN (SELECT dataelementid AS id FROM tracker_elements WHERE code = element_code) ON dataelementid = id
    ) AS entry
    JOIN ({events}) USING (programstageinstanceid)"""
_PER_ENROLLMENT_TEMPLATE = """
    SELECT programinstanceid, {result}, lastupdated
    FROM tracker_enrollments
    LEFT JOIN (SELECT programinstanceid, {aggregate} AS total, max(lastupdated) AS lastupdated FROM ({rows}) GROUP BY 1)
        USING (programinstanceid)"""

_TABLE_FUNCTIONS = {
    # The REBALANCE hint adds a plain shuffle before any downstream join, so that AQE can split
    # a skewed enrollment on the other side of the join.
    "changed_enrollments(program_uid STRING, since TIMESTAMP_NTZ)": """
        SELECT /*+ REBALANCE */ programinstanceid
        FROM tracker_enrollments
        SEMI JOIN (SELECT programid FROM tracker_programs WHERE uid = program_uid) USING (programid)
        SEMI JOIN (SELECT DISTINCT programinstanceid FROM tracker_events WHERE lastupdated > since)
            USING (programinstanceid)""",
    "stage_events(stage_uid STRING)": _SINGLE_STAGE_EVENTS_SQL,
    "stage_values(stage_uids ARRAY<STRING>, element_code STRING)": _EVENT_VALUES_TEMPLATE.format(
        events=_MULTI_STAGE_EVENTS_SQL
    ),
    "first_event(stage_uid STRING)": _FIRST_EVENT,
    "last_event(stage_uid STRING)": _LAST_EVENT,
    "first_event_value(stage_uid STRING, element_code STRING)": _EVENT_VALUES_TEMPLATE.format(
        events=_FIRST_EVENT
    ),
    "last_event_value(stage_uid STRING, element_code STRING)": _EVENT_VALUES_TEMPLATE.format(
        events=_LAST_EVENT
    ),
    "event_count(stage_uids ARRAY<STRING>)": _PER_ENROLLMENT_TEMPLATE.format(
        result="coalesce(total, 0) AS events",
        aggregate="count(*)",
        rows=_MULTI_STAGE_EVENTS_SQL,
    ),
    "value_sum(stage_uid STRING, element_code STRING)": _PER_ENROLLMENT_TEMPLATE.format(
        result="total",
        aggregate=f"sum({numbers.integer('value')})",
        rows=_EVENT_VALUES_TEMPLATE.format(events=_SINGLE_STAGE_EVENTS_SQL),
    ),
}


def register_scalar_functions(spark: SparkSession) -> None:
    """Register ``calendar_days``, ``session_mode``, ``exit_outcome``, ``as_number`` and ``as_integer``."""
    for signature, body in _SCALAR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(tracker: Tracker) -> None:
    """Register the six tracker tables as ``tracker_*`` temporary views."""
    views = {
        "tracker_programs": tracker.programs.rows,
        "tracker_stages": tracker.stages.rows,
        "tracker_elements": tracker.elements.rows,
        "tracker_enrollments": tracker.enrollments,
        "tracker_events": tracker.events,
        "tracker_values": tracker.values,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_table_functions(tracker: Tracker) -> None:
    """Register table-valued functions over ``tracker``. All but ``changed_enrollments`` exclude deleted events.

    ``stage_events``, ``first_event`` and ``last_event`` return full event rows. ``stage_values``, ``first_event_value``
    and ``last_event_value`` return full value rows with their enrollment ID. ``event_count`` and ``value_sum`` return
    one row per enrollment, with the latest ``lastupdated`` timestamp of the aggregated rows.
    """
    register_views(tracker)
    for signature, body in _TABLE_FUNCTIONS.items():
        tracker.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )
