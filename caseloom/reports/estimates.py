"""Approximate dashboard metrics from mergeable sketches. Each uses one scan and bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.times import days_between, month_start
from caseloom.operators.events import NOT_DELETED
from caseloom.operators.facts import CaseFacts
from caseloom.schema import ELEMENT, ENROLLMENT, STAGE
from caseloom.sources.tracker import Tracker

# 2^14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Tracking this many values keeps the error of each frequency estimate under 0.2% of the element's rows.
_MAX_TRACKED_VALUES = 1_000


def estimate_active_cases(tracker: Tracker) -> DataFrame:
    """Count non-deleted events and estimate distinct cases per stage, by month, by year and overall.

    The yearly and overall rollups merge the monthly sketches instead of rescanning the events.
    """
    periods = "array(format_string('%04d-%02d', year(month), month(month)), format_string('%04d', year(month)), 'all')"
    return (
        tracker.events.filter(f"{NOT_DELETED} AND executiondate IS NOT NULL")
        .groupBy(STAGE, F.expr(f"{month_start('executiondate')} AS month"))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr(f"hll_sketch_agg({ENROLLMENT}, {_REGISTER_BITS}) AS sketch"),
        )
        .join(tracker.stages.lookup, STAGE)
        .selectExpr(
            "uid AS stage_uid", f"explode({periods}) AS period", "event_count", "sketch"
        )
        .groupBy("stage_uid", "period")
        .agg(
            F.expr("sum(event_count) AS event_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS cases"),
        )
    )


def estimate_length_quantiles(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Estimate the p50, p90 and p99 length of care in days, per closure year."""
    facts = CaseFacts(tracker)
    opened, closed = (
        facts.over_events([stage], "min(executiondate)")
        for stage in (care.first_visit, care.closure)
    )
    return (
        facts.select(
            closure_year=f"year({closed})", length=days_between(opened, closed)
        )
        .filter("length IS NOT NULL")
        .groupBy("closure_year")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr(
                f"percentile_approx(length, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "closure_year",
            "cases",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def profile_elements(tracker: Tracker) -> DataFrame:
    """Profile each element: row count including duplicates, max length, and approximate cardinality and mode."""
    return (
        tracker.values.groupBy(ELEMENT)
        .agg(
            F.expr("count(*) AS value_rows"),
            F.expr("count_if(value IS NULL) AS null_values"),
            F.expr("max(char_length(value)) AS max_length"),
            # Hash first so the sketch counts empty strings, which it would otherwise skip.
            F.expr(
                f"hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), {_REGISTER_BITS}) AS sketch"
            ),
            F.expr(
                f"approx_top_k(value, 1, {_MAX_TRACKED_VALUES}) FILTER (WHERE value IS NOT NULL) AS frequent"
            ),
            F.expr("min(value) AS any_text"),
        )
        .join(tracker.elements.lookup, ELEMENT, "left")
        .selectExpr(
            ELEMENT,
            "code",
            "value_rows",
            "null_values",
            "max_length",
            "hll_sketch_estimate(sketch) AS distinct_values",
            # The top-k result is empty only if there is no heavy hitter, so any value is an acceptable fallback.
            "coalesce(get(frequent, 0).item, any_text) AS top_value",
        )
    )
