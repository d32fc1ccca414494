"""Audits that check whether the names a rule pack references exist and its stored results are up to date."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.operators.values import get_element_values
from caseloom.plans.refresh import preview_pack
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.schema import ELEMENT, PROGRAM, STAGE, VALUE_KEY
from caseloom.sources.tracker import Tracker


def count_name_usage(
    tracker: Tracker, programs: list[str], stages: list[str], codes: list[str]
) -> DataFrame:
    """Return each name's ``id`` (null if unknown) and the number of enrollments, events or values that reference it."""
    dimensions = {
        "program": (tracker.programs, programs),
        "stage": (tracker.stages, stages),
        "element": (tracker.elements, codes),
    }
    values_sql = ", ".join(
        f"({literal(kind)}, {literal(name)}, CAST({literal(dimension.find(name))} AS BIGINT))"
        for kind, (dimension, names) in dimensions.items()
        for name in dict.fromkeys(names)
    )
    references = [
        tracker.enrollments.filter(tracker.programs.among(*programs)).selectExpr(
            "'program'", PROGRAM
        ),
        tracker.events.filter(tracker.stages.among(*stages)).selectExpr(
            "'stage'", STAGE
        ),
        get_element_values(tracker, *codes)
        .select(*VALUE_KEY)
        .distinct()
        .selectExpr("'element'", ELEMENT),
    ]
    usage_counts = (
        reduce(DataFrame.union, references)
        .toDF("kind", "id")
        .groupBy("kind", "id")
        .count()
    )
    resolved_names = tracker.spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS resolved(kind, name, id)"
    )
    return resolved_names.join(usage_counts, ["kind", "id"], "left").selectExpr(
        "kind", "name", "id", "coalesce(count, 0) AS uses"
    )


def measure_drift(tracker: Tracker, pack: RulePack = INDIVIDUAL_CARE_PACK) -> DataFrame:
    """Compare stored values with the current rule output and count matches and mismatches per derived field."""
    metric_conditions = {
        "matching": "effect = 'update' AND NOT alters",
        "differing": "effect = 'update' AND alters",
        "missing": "effect = 'insert'",
        "surplus": "effect = 'remove'",
        "rightly_absent": "effect = 'none'",
    }
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in metric_conditions.items()
    )
    return (
        preview_pack(tracker, pack=pack).groupBy("stage_uid", "code").agg(*count_exprs)
    )
