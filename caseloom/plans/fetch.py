"""Store tracker tables so that an enrollment can be looked up without a full table scan."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.operators.enrollments import select_cases
from caseloom.schema import ENROLLMENT, EVENT, EVENTS, VALUES
from caseloom.sources.store import Draft, Snapshot, open_tracker


def store_tracker(spark: SparkSession, source: str, output: str) -> Snapshot:
    """Copy all events and values into ``output``, clustered by enrollment.

    No rules are applied, and any job can continue from the result.
    """
    draft = Draft(spark, source, output, reads=[EVENTS, VALUES])
    draft.hold(EVENTS, VALUES)
    return draft.commit()


def fetch_case_records(
    spark: SparkSession, location: str, enrollments: DataFrame | Iterable[int]
) -> DataFrame:
    """Return every event that currently belongs to ``enrollments``, deleted or not, with all its ``data_values``.

    Values are sorted by element, and an event without any has an empty array. Null IDs, duplicate IDs and IDs without
    events add no rows. ``location`` may be any job output or export, but an export requires a full scan.
    """
    if not isinstance(enrollments, DataFrame):
        id_literals = ", ".join(map(literal, enrollments))
        enrollments = spark.sql(
            f"SELECT explode(CAST(array({id_literals}) AS ARRAY<BIGINT>)) AS {ENROLLMENT}"
        )
    cases = select_cases(
        open_tracker(spark, location), enrollments.dropna(subset=ENROLLMENT)
    ).tracker
    value_struct = (
        f"struct({', '.join(name for name in VALUES.columns if name != EVENT)})"
    )
    values_by_event = cases.values.groupBy(EVENT).agg(
        F.expr(f"sort_array(collect_set({value_struct})) AS entries")
    )
    return cases.events.join(values_by_event, EVENT, "left").selectExpr(
        *dict.fromkeys([ENROLLMENT, *EVENTS.columns]),
        "coalesce(entries, array()) AS data_values",
    )
