"""Full-table maintenance jobs that do not need change detection."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.literals import literal
from caseloom.operators.edits import to_delete_edits
from caseloom.operators.events import NOT_DELETED, get_first_events, stage_events
from caseloom.operators.facts import Field
from caseloom.plans.ingest import write_edited_values
from caseloom.rules.engine import resolve_element_ids
from caseloom.rules.single_source import (
    AMBIGUOUS_ENROLLMENTS,
    CopyToAll,
    CountToAll,
    DaysToAll,
    StageRule,
    evaluate_stage_rules,
)
from caseloom.runtime.parallel import run_concurrently
from caseloom.schema import (
    ELEMENT,
    ELEMENTS,
    ENROLLMENT,
    EVENT,
    EVENTS,
    RULE_AUTHOR,
    STAGES,
    VALUE_KEY,
    VALUES,
    Table,
)
from caseloom.sources.store import Draft, Snapshot
from caseloom.sources.tracker import Tracker

RETRACTED_VALUES = Table(
    "retracted_values",
    {
        ENROLLMENT: "bigint",
        EVENT: "bigint",
        ELEMENT: "bigint",
        "code": "string",
        "value": "string",
        "reason": "string",
    },
    (EVENT, ELEMENT),
    optional=True,
)


def build_closure_rules(
    run_time: datetime, care: CareProgram = INDIVIDUAL_CARE
) -> list[StageRule]:
    """Build the closure rules for diagnosis, follow-up count, consultation count and length of care.

    Unlike the scheduled job, these rules count the first visit as a consultation and every consultation as a
    follow-up.
    """
    closure_field = partial(Field, care.closure)
    visit_stages = (care.first_visit, care.consultation)
    return [
        CopyToAll(
            source=Field(care.first_visit, mh.DIAGNOSIS),
            target=closure_field(mh.DIAGNOSIS),
        ),
        CountToAll(
            stages=(care.consultation,),
            target=closure_field(mh.FOLLOWUP_COUNT),
            run_time=run_time,
        ),
        CountToAll(
            stages=visit_stages,
            target=closure_field(mh.CONSULTATION_COUNT),
            run_time=run_time,
        ),
        DaysToAll(
            start_stage=care.first_visit,
            end_stage=care.closure,
            target=closure_field(mh.LENGTH_OF_CARE),
            run_time=run_time,
        ),
    ]


def refresh_all_closures(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime,
    care: CareProgram = INDIVIDUAL_CARE,
) -> Snapshot:
    """Apply the rules from ``build_closure_rules`` to all closures in all programs, including soft-deleted ones.

    Only the ``value`` column of existing rows is updated, and event timestamps are unchanged. Enrollments with
    multiple sources are skipped and quarantined.
    """
    draft = Draft(spark, source, output, reads=[STAGES, ELEMENTS, EVENTS, VALUES])
    tracker = draft.base.tracker
    rules = build_closure_rules(run_time, care)
    result = evaluate_stage_rules(tracker, rules)
    edits = resolve_element_ids(
        tracker, result.changes, (rule.target.code for rule in rules)
    )
    run_concurrently(
        spark,
        lambda: write_edited_values(draft, edits.replace("upsert", "amend", "op")),
        lambda: draft.replace(AMBIGUOUS_ENROLLMENTS, result.ambiguous),
    )
    return draft.commit()


def find_orphaned_values(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Return derived values that will never be refreshed because no rule targets their events anymore."""
    untargeted_events = (
        stage_events(tracker, care.consultation, care.closure, include_deleted=True)
        .filter(f"NOT {NOT_DELETED} OR {tracker.stages.among(care.closure)}")
        .join(get_first_events(tracker, care.closure), EVENT, "left_anti")
        .selectExpr(
            ENROLLMENT,
            EVENT,
            f"IF({NOT_DELETED}, 'extra_closure', 'not_live') AS reason",
        )
    )
    return (
        tracker.values.filter(f"storedby = {literal(RULE_AUTHOR)}")
        .select(*VALUE_KEY, "value")
        .distinct()
        .join(untargeted_events, EVENT)
        .join(tracker.elements.lookup, ELEMENT, "left")
        .select(*RETRACTED_VALUES.columns)
    )


def retract_orphaned_values(
    spark: SparkSession, source: str, output: str, care: CareProgram = INDIVIDUAL_CARE
) -> Snapshot:
    """Delete orphaned values and record them in ``retracted_values``. Event timestamps are unchanged."""
    draft = Draft(spark, source, output, reads=[STAGES, ELEMENTS, EVENTS, VALUES])
    tracker = draft.base.tracker
    retracted_values = draft.replace(
        RETRACTED_VALUES, find_orphaned_values(tracker, care)
    )
    write_edited_values(draft, to_delete_edits(retracted_values))
    return draft.commit()


def compact(
    spark: SparkSession, output: str, tables: Sequence[Table] = (EVENTS, VALUES)
) -> Snapshot:
    """Rewrite each of ``tables`` stored in the output as a single Parquet directory to avoid merging deltas on read.

    This also clusters values that were added later with the rest of their case.
    """
    draft = Draft(spark, output, output)
    run_concurrently(
        spark,
        *(
            partial(draft.replace, table, draft.base.read(table))
            for table in tables
            if draft.holds(table)
        ),
    )
    return draft.commit()
