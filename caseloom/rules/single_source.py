"""Rules for stages that occur once per enrollment.

These rules do not choose among events. They expect a single value or date per stage, including deleted events,
and skip and report enrollments with more than one. They do not see each other's writes.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from caseloom.functions.literals import literal, named_struct
from caseloom.functions.times import days_between
from caseloom.operators.events import stage_events
from caseloom.operators.facts import Cell, Field
from caseloom.rules.case import CHANGE_COLUMNS, Case, Write
from caseloom.rules.generic import build_difference_write
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT, Table
from caseloom.sources.parquet import create_empty_df
from caseloom.sources.tracker import Tracker

AMBIGUOUS_ENROLLMENTS = Table(
    "ambiguous_enrollments",
    {ENROLLMENT: "bigint", "source": "string", "candidates": "bigint"},
    optional=True,
)


class SingleSourceCase(Case):
    """A case whose source values and dates must be unique per enrollment."""

    def __init__(self, tracker: Tracker):
        super().__init__(tracker)
        self._candidates: dict[str, str] = {}

    def only_value(self, field: Field) -> tuple[Cell, str]:
        """Return the field's cell and a SQL predicate that checks it has at most one row."""
        count = self._candidates[str(field)] = self.count_rows(
            field, include_deleted=True
        )

        def aggregate_column(name: str) -> str:
            return self.over_values(
                field, "max", lambda cell: cell.column(name), include_deleted=True
            )

        return Cell(field, f"{count} > 0", aggregate_column), f"{count} <= 1"

    def only_date(self, stage: str) -> tuple[str, str]:
        """Return the stage's event date and a SQL predicate that checks it has at most one event."""
        count = self._candidates[stage] = self.count(stage, include_deleted=True)
        return (
            self.over_events([stage], "max(executiondate)", include_deleted=True),
            f"{count} <= 1",
        )

    def ambiguous(self, case_df: DataFrame) -> DataFrame:
        """Return one row per (enrollment, source) pair in ``case_df`` that has multiple candidates."""
        if not self._candidates:
            return create_empty_df(self.tracker.spark, AMBIGUOUS_ENROLLMENTS)
        sources = ", ".join(
            named_struct(source=literal(name), candidates=count)
            for name, count in self._candidates.items()
        )
        return case_df.selectExpr(ENROLLMENT, f"inline(array({sources}))").filter(
            "candidates > 1"
        )


@dataclass(frozen=True)
class SingleSourceResult:
    """Change rows, and the enrollments that were skipped because a source was not unique."""

    changes: DataFrame
    ambiguous: DataFrame


@dataclass(frozen=True, kw_only=True)
class StageRule(ABC):
    """A rule that upserts to every event of its target stage, including deleted events. Nulls are also written."""

    target: Field

    @abstractmethod
    def decide(self, case: SingleSourceCase) -> Write:
        """Build the rule's write from the case's facts."""


@dataclass(frozen=True, kw_only=True)
class CopyToAll(StageRule):
    """Copy the unique source value with its author and timestamps. No-op if it is missing or null."""

    source: Field

    def decide(self, case: SingleSourceCase) -> Write:
        cell, is_unique = case.only_value(self.source)
        return Write.copy(cell, when=f"{is_unique} AND {cell.text} IS NOT NULL")


@dataclass(frozen=True, kw_only=True)
class CountToAll(StageRule):
    """Count the events in ``stages``, including deleted ones, using the run time as the timestamp."""

    stages: tuple[str, ...]
    run_time: datetime

    def decide(self, case: SingleSourceCase) -> Write:
        return Write(
            case.count(*self.stages, include_deleted=True), literal(self.run_time)
        )


@dataclass(frozen=True, kw_only=True)
class DaysToAll(StageRule):
    """Compute the calendar days between two stages (null if a date is missing), using the run time as the timestamp."""

    start_stage: str
    end_stage: str
    run_time: datetime

    def decide(self, case: SingleSourceCase) -> Write:
        (start, start_is_unique), (end, end_is_unique) = case.only_date(
            self.start_stage
        ), case.only_date(self.end_stage)
        return Write(
            days_between(start, end),
            literal(self.run_time),
            when=f"{start_is_unique} AND {end_is_unique}",
        )


def evaluate_stage_rules(
    tracker: Tracker, rules: Sequence[StageRule]
) -> SingleSourceResult:
    """Evaluate rules that share a target stage, using one aggregation and one join back to its events."""
    stages = {rule.target.stage for rule in rules}
    if len(stages) != 1 or len({rule.target for rule in rules}) != len(rules):
        raise ValueError("the rules must write different codes on one stage")
    case = SingleSourceCase(tracker)
    write_structs = ", ".join(
        _build_write_struct(rule.target, rule.decide(case)) for rule in rules
    )
    has_target = f"{case.count(*stages, include_deleted=True)} > 0"
    case_df = materialize(case.frame())
    case_writes = case_df.filter(has_target).selectExpr(
        ENROLLMENT, f"array({write_structs}) AS writes"
    )
    target_events = stage_events(tracker, *stages, include_deleted=True).select(
        ENROLLMENT, EVENT
    )
    changes = (
        tracker.join_cases(target_events, case_writes)
        .selectExpr(ENROLLMENT, EVENT, "'upsert' AS op", "inline(writes)")
        .filter("applies")
        .select(*CHANGE_COLUMNS)
    )
    return SingleSourceResult(changes, case.ambiguous(case_df))


def subtract_stages(
    tracker: Tracker, minuend: Field, subtrahend: Field, target: Field
) -> SingleSourceResult:
    """Write the difference between two stages' unique numeric values to the first non-deleted target event.

    Both stages must have a non-deleted event. If either number is missing, the target is deleted.
    """
    case = SingleSourceCase(tracker)
    (left, left_is_unique), (right, right_is_unique) = case.only_value(
        minuend
    ), case.only_value(subtrahend)
    condition = f"{case.has(minuend.stage, subtrahend.stage)} AND {left_is_unique} AND {right_is_unique}"
    case.record(target, build_difference_write(case, left, right, when=condition))
    case_df = materialize(case.frame())
    return SingleSourceResult(
        case.case_changes(case_df).select(*CHANGE_COLUMNS), case.ambiguous(case_df)
    )


def _build_write_struct(target: Field, write: Write) -> str:
    return named_struct(
        applies=write.when or "true", code=literal(target.code), **write.columns
    )
