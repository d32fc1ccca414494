"""The per-enrollment view that rules read: the stored tables overlaid with pending writes from earlier rules.

Writes are not applied to the tables between rules. Each adds a few columns to the enrollment's row,
and later rules read those columns, so a whole chain of rules compiles to a single projection.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions import numbers
from caseloom.functions.literals import literal, named_struct
from caseloom.functions.times import latest
from caseloom.operators.events import VISIT_ORDER, assign_session_numbers
from caseloom.operators.facts import CaseFacts, Cell, Field, Visit
from caseloom.operators.picks import EventScope
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT, RULE_AUTHOR
from caseloom.sources.tracker import Tracker

CHANGE_COLUMNS = [
    ENROLLMENT,
    EVENT,
    "code",
    "op",
    "value",
    "storedby",
    "created",
    "lastupdated",
]


@dataclass(frozen=True)
class Write:
    """A write produced by a rule, defined as SQL expressions.

    If ``when`` is true or omitted, ``value`` is upserted, and a null value deletes the target. Otherwise the
    stored row is unchanged. ``stamp`` should be the latest input timestamp, not the wall-clock time.
    A new row's ``created`` defaults to ``stamp``.
    """

    value: str
    stamp: str
    when: str | None = None
    storedby: str = literal(RULE_AUTHOR)
    created: str | None = None

    @classmethod
    def copy(cls, source: Cell, when: str) -> "Write":
        """Build a write that copies ``source``, preserving its author and timestamps."""
        return cls(
            source.text,
            source.stamp,
            when,
            source.column("storedby"),
            source.column("created"),
        )

    @property
    def columns(self) -> dict[str, str]:
        """The column expressions for the row to upsert."""
        return {
            "value": f"CAST({self.value} AS STRING)",
            "storedby": self.storedby,
            "created": self.created or self.stamp,
            "lastupdated": self.stamp,
        }


@dataclass(frozen=True, kw_only=True)
class Rule(ABC):
    """Base class for rules that maintain the derived field ``target``."""

    target: Field

    @abstractmethod
    def apply_to(self, case: "Case") -> None:
        """Record the rule's writes in ``case``."""

    def named_fields(self) -> list[Field]:
        return [
            parameter
            for parameter in vars(self).values()
            if isinstance(parameter, Field)
        ]

    def named_stages(self) -> list[str]:
        return [field.stage for field in self.named_fields()]


class CaseRule(Rule):
    """A rule that writes to the first non-deleted event of its target stage, or is a no-op if there is none."""

    @abstractmethod
    def decide(self, case: "Case") -> Write:
        """Build the rule's write from the case's facts."""

    def apply_to(self, case: "Case") -> None:
        case.record(self.target, self.decide(case))


class UnappliedWriteError(Exception):
    """Raised when a rule's read requires an earlier write to be applied to the tables first."""


@dataclass(frozen=True)
class _WriteStep:
    """A write and the struct column that holds its change row. The event id is null where the write is a no-op."""

    write: Write
    column: str

    @property
    def applies(self) -> str:
        return f"{self.column}.{EVENT} IS NOT NULL"

    @property
    def upserts(self) -> str:
        return f"({self.applies} AND {self.column}.value IS NOT NULL)"

    def upserted(self, name: str) -> str:
        """Build SQL for a column of the upserted row, which is null if there is no upsert."""
        return f"IF({self.upserts}, {self.column}.{name}, NULL)"


class Case(CaseFacts):
    """Per-enrollment facts that reflect the writes recorded so far."""

    def __init__(self, tracker: Tracker):
        super().__init__(tracker)
        self._steps: dict[Field, _WriteStep] = {}
        self._step_columns: list[str] = []
        self._numberings: dict[Field, DataFrame] = {}
        self._number_checks: set[tuple[Field, str]] = set()

    def number(self, cell: Cell, max_digits: int = numbers.MAX_DIGITS) -> str:
        """Parse the cell as a decimal. Invalid values become null and are reported as malformed."""
        self._number_checks.add((cell.field, numbers.is_number("value", max_digits)))
        return numbers.number(cell.text, max_digits)

    def integer(self, cell: Cell) -> str:
        """Parse the cell as an integer. Invalid values become null and are reported as malformed."""
        self._number_checks.add((cell.field, numbers.is_integer("value")))
        return numbers.integer(cell.text)

    def pick(self, scope: EventScope, field: Field) -> Cell:
        if field in self._steps and scope is EventScope.FIRST:
            return self._after_write(field)
        if field in self._steps and scope is EventScope.ALL:
            first_cell = self._after_write(field)
            return first_cell.when(
                first_cell.present,
                otherwise=super().pick(EventScope.AFTER_FIRST, field),
            )
        self._require_not_written(field)
        return super().pick(scope, field)

    def over_values(
        self,
        field: Field,
        agg_function: str,
        value_expr: Callable[[Cell], str],
        include_deleted: bool = False,
        equals: str | None = None,
    ) -> str:
        self._require_not_written(field)
        return super().over_values(
            field, agg_function, value_expr, include_deleted, equals
        )

    def first_event(self, stage: str) -> Visit:
        stored = super().first_event(stage)
        return replace(
            stored, stamp=latest(stored.stamp, *self._raised_stamps(stage, "first"))
        )

    def latest_stamp(self, *stages: str) -> str:
        pending_timestamps = [
            timestamp
            for stage in stages
            for timestamp in self._raised_stamps(stage, "latest")
        ]
        return latest(super().latest_stamp(*stages), *pending_timestamps)

    def record(self, target: Field, write: Write) -> None:
        """Record a write to the first non-deleted event of the target's stage."""
        step = _WriteStep(write, f"write_{len(self._steps)}")
        event_id = self.first_event(target.stage).id
        change_struct = named_struct(
            **{
                EVENT: f"IF({write.when}, {event_id}, NULL)" if write.when else event_id
            },
            stage_uid=literal(target.stage),
            code=literal(target.code),
            **write.columns,
        )
        self._step_columns.append(f"{change_struct} AS {step.column}")
        self._steps[target] = step

    def record_numbering(self, target: Field) -> None:
        """Record a session number for every non-deleted event of the target's stage."""
        if any(
            field.stage == target.stage for field in [*self._steps, *self._numberings]
        ):
            raise UnappliedWriteError(target.stage)
        self._numberings[target] = assign_session_numbers(
            self.tracker, target.stage
        ).select(ENROLLMENT, EVENT, "executiondate", "position", "numbered_stamp")

    @property
    def number_checks(self) -> set[tuple[Field, str]]:
        """The stored fields that were parsed as numbers, each with the predicate that validates its ``value``."""
        return {
            (field, check)
            for field, check in self._number_checks
            if field in self.fields_read
        }

    def frame(self) -> DataFrame:
        facts = super().frame()
        for index, numbered_events in enumerate(self._numberings.values()):
            timestamps = numbered_events.groupBy(ENROLLMENT).agg(
                F.expr(
                    f"min_by(numbered_stamp, {VISIT_ORDER}) AS first_numbered_{index}"
                ),
                F.expr(f"max(numbered_stamp) AS latest_numbered_{index}"),
            )
            facts = facts.join(timestamps, ENROLLMENT, "left")
        return facts.selectExpr("*", *self._step_columns)

    def changes(self) -> DataFrame:
        """Return all recorded writes as change rows, with ``CHANGE_COLUMNS`` and the target's ``stage_uid``."""
        change_dfs = []
        if self._steps:
            # Materialize so the session numbers and the timestamps that other rules read share one ranking.
            self._numberings = {
                target: materialize(events)
                for target, events in self._numberings.items()
            }
            change_dfs.append(self.case_changes(self.frame()))
        change_dfs += [
            _build_numbering_changes(target, events)
            for target, events in self._numberings.items()
        ]
        return reduce(DataFrame.union, change_dfs)

    @cached_property
    def stored_changes(self) -> DataFrame:
        """The ``changes``, materialized on first access. Do not record further writes after that."""
        return materialize(self.changes())

    def case_changes(self, df: DataFrame) -> DataFrame:
        """Explode the first-event writes in ``df``, the output of ``frame()``, into one row per change."""
        return (
            df
            # Build the array in a separate projection to keep it out of the code that runs once per change row.
            .selectExpr(
                ENROLLMENT,
                f"array({', '.join(step.column for step in self._steps.values())}) AS writes",
            )
            .selectExpr(ENROLLMENT, "inline_outer(writes)")
            .filter(f"{EVENT} IS NOT NULL")
            .selectExpr(
                ENROLLMENT,
                EVENT,
                "code",
                "IF(value IS NULL, 'delete', 'upsert') AS op",
                "value",
                *(
                    f"IF(value IS NULL, NULL, {name}) AS {name}"
                    for name in ("storedby", "created", "lastupdated")
                ),
                "stage_uid",
            )
        )

    def _after_write(self, field: Field) -> Cell:
        """Return the field's cell on the first event after its rule's upsert, delete or no-op."""
        step = self._steps[field]
        written = Cell(
            field, step.upserts, lambda name: self._written_column(field, name)
        )
        if step.write.when is None:
            return written
        return written.when(
            step.applies, otherwise=super().pick(EventScope.FIRST, field)
        )

    def _written_column(self, field: Field, name: str) -> str:
        step = self._steps[field]
        if name in ("value", "lastupdated"):
            return step.upserted(name)
        # An upsert preserves the other columns of an existing row.
        stored = super().pick(EventScope.FIRST, field)
        insert_value = "false" if name == "flag" else f"{step.column}.{name}"
        return f"IF({step.upserts}, IF({stored.present}, {stored.column(name)}, {insert_value}), NULL)"

    def _raised_stamps(self, stage: str, position: str) -> list[str]:
        """Return the timestamps that earlier upserts propagate to the stage's ``first`` or ``latest`` event."""
        upsert_ts = [
            step.upserted("lastupdated")
            for field, step in self._steps.items()
            if field.stage == stage
        ]
        numbering_ts = [
            f"{position}_numbered_{i}"
            for i, field in enumerate(self._numberings)
            if field.stage == stage
        ]
        return upsert_ts + numbering_ts

    def _require_not_written(self, field: Field) -> None:
        if field in self._steps or field in self._numberings:
            raise UnappliedWriteError(field)


def _build_numbering_changes(target: Field, numbered_events: DataFrame) -> DataFrame:
    return numbered_events.selectExpr(
        ENROLLMENT,
        EVENT,
        f"{literal(target.code)} AS code",
        "'upsert' AS op",
        "CAST(position AS STRING) AS value",
        f"{literal(RULE_AUTHOR)} AS storedby",
        "numbered_stamp AS created",
        "numbered_stamp AS lastupdated",
        f"{literal(target.stage)} AS stage_uid",
    )
