"""Catch up after a pause by repeating the scheduled incremental run until the values converge."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.literals import literal
from caseloom.operators.edits import with_edit_effects
from caseloom.plans.reconcile import Intake
from caseloom.plans.refresh import VALUES_BEFORE_RULES, StagedRun, stage_incremental
from caseloom.plans.writes import PROCESSED_ENROLLMENTS, RULE_CHANGES
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.schema import VALUE_KEY, Table
from caseloom.sources.parquet import create_single_row_df
from caseloom.sources.store import Snapshot

CATCH_UP_RUNS = Table(
    "catch_up_runs",
    {
        "first_start": "timestamp_ntz",
        "run": "int",
        "started": "timestamp_ntz",
        "run_cursor": "timestamp_ntz",
        "enrollments": "bigint",
        "values_changed": "bigint",
        "logged": "boolean",
    },
    optional=True,
)


def catch_up(
    spark: SparkSession,
    source: str,
    output: str,
    first_start: datetime,
    interval: timedelta = timedelta(seconds=60),
    pack: RulePack = INDIVIDUAL_CARE_PACK,
    max_runs: int = 100,
    intake: Intake = Intake(),
) -> DataFrame:
    """Repeat the incremental run until no values change, and return one summary row per run.

    Each run commits its summary together with its tables, so a call with the same ``first_start`` resumes
    after the last completed run. Rules that depend on their own output may never converge; they fail the job
    after ``max_runs``.
    """
    snapshot = Snapshot.current(spark, source, output)
    run_count, values_changed = (
        _read_runs(snapshot, first_start)
        .selectExpr("count(*)", "max_by(values_changed, run)")
        .first()
    )
    while values_changed != 0:
        if run_count >= max_runs:
            raise RuntimeError(f"values still change after {run_count} runs")
        staged_run = stage_incremental(
            spark, source, output, first_start + run_count * interval, pack, intake
        )
        run_count += 1
        enrollment_count, values_changed = _compute_run_metrics(staged_run)
        summary = create_single_row_df(
            spark,
            CATCH_UP_RUNS,
            first_start=first_start,
            run=run_count,
            started=staged_run.run_time,
            run_cursor=staged_run.cursor,
            enrollments=enrollment_count,
            values_changed=values_changed,
            logged=staged_run.found_work,
        )
        staged_run.draft.append(CATCH_UP_RUNS, summary)
        snapshot = staged_run.commit()
    return _read_runs(snapshot, first_start)


def _read_runs(snapshot: Snapshot, first_start: datetime) -> DataFrame:
    return (
        snapshot.read(CATCH_UP_RUNS)
        .filter(f"first_start = {literal(first_start)}")
        .drop("first_start")
    )


def _compute_run_metrics(staged_run: StagedRun) -> list[int]:
    """Count the enrollments a run processed and the values it inserted, deleted or updated."""
    if not staged_run.found_work:
        return [0, 0]
    preview = staged_run.draft.preview()
    changes = preview.read(RULE_CHANGES)
    effects = with_edit_effects(
        preview.read(VALUES_BEFORE_RULES, KeySet.of_stored(changes.select(*VALUE_KEY))),
        changes,
    )
    return run_concurrently(
        preview.spark,
        preview.read(PROCESSED_ENROLLMENTS).count,
        effects.filter("alters").count,
    )
