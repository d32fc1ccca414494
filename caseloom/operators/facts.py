"""Compute any number of per-enrollment facts with a fixed number of shuffles.

Callers register facts and get back SQL expressions that reference them. ``CaseFacts.frame`` then computes all
registered facts in at most two aggregations by enrollment:

- *totals* aggregate over all events, such as counts, sums and latest timestamps. Values are pre-aggregated to a few
  numbers per event before the shuffle;
- *picks* select whole value rows, such as the one on a first event. The events are selected first, so only their
  rows are processed further.

Both use map-side partial aggregation, so even a heavily skewed enrollment shuffles just one row per task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.operators.events import NOT_DELETED, stage_events, build_visit_sort_key
from caseloom.operators.picks import EventScope, ValueSelector
from caseloom.operators.values import with_values
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.tracker import Tracker


@dataclass(frozen=True)
class Field:
    """A data element within a stage, identified by stage uid and element code."""

    stage: str
    code: str

    def __str__(self) -> str:
        return f"{self.stage}.{self.code}"


@dataclass(frozen=True)
class Cell:
    """SQL expressions for an optional value row. ``column`` references a column, null if the row is missing."""

    field: Field
    present: str
    column: Callable[[str], str]

    @property
    def text(self) -> str:
        return self.column("value")

    @property
    def stamp(self) -> str:
        return self.column("lastupdated")

    def matches(self, text: str | None) -> str:
        """Build a predicate that checks the row's value equals ``text``, or that the row exists if ``text`` is None."""
        return self.present if text is None else f"{self.text} = {literal(text)}"

    def when(self, condition: str, otherwise: "Cell") -> "Cell":
        """Return a cell that evaluates to this one if ``condition`` is true, and to ``otherwise`` if not."""
        return Cell(
            self.field,
            f"IF({condition}, {self.present}, {otherwise.present})",
            lambda name: f"IF({condition}, {self.column(name)}, {otherwise.column(name)})",
        )


@dataclass(frozen=True)
class Visit:
    """SQL expressions for an optional event."""

    id: str
    date: str
    stamp: str

    @property
    def exists(self) -> str:
        return f"{self.id} IS NOT NULL"


class CaseFacts:
    """Query builder for per-enrollment facts. Deleted events are excluded unless stated otherwise."""

    def __init__(self, tracker: Tracker):
        self.tracker = tracker
        self.fields_read: set[Field] = set()
        self._stages: set[str] = set()
        self._reads_deleted = False
        self._totals: dict[str, str] = {}
        self._readings: dict[tuple[str, str], str] = {}
        self._picks = ValueSelector(tracker)

    def over_events(
        self, stages: Sequence[str], agg_expr: str, include_deleted: bool = False
    ) -> str:
        """Register a single SQL aggregate call over the enrollment's events in ``stages`` and return its alias."""
        self._look_at(stages, include_deleted)
        condition = self.tracker.stages.among(*stages) + (
            "" if include_deleted else f" AND {NOT_DELETED}"
        )
        return self._totals.setdefault(
            f"{agg_expr} FILTER (WHERE {condition})", f"total_{len(self._totals)}"
        )

    def over_values(
        self,
        field: Field,
        agg_func: str,
        build_expr: Callable[[Cell], str],
        include_deleted: bool = False,
        equals: str | None = None,
    ) -> str:
        """Register the SQL aggregate ``agg_func`` over the field's rows and return its alias.

        ``build_expr`` supplies the per-row expression. If ``equals`` is set, only rows with that value are included.
        """
        self.fields_read.add(field)
        cell = Cell(field, present="true", column=str)
        row_expr = (
            build_expr(cell)
            if equals is None
            else f"IF({cell.matches(equals)}, {build_expr(cell)}, NULL)"
        )
        alias = self._readings.setdefault(
            (field.code, row_expr), f"reading_{len(self._readings)}"
        )
        return self.over_events([field.stage], f"{agg_func}({alias})", include_deleted)

    def count(self, *stages: str, include_deleted: bool = False) -> str:
        return self.over_events(stages, "count(*)", include_deleted)

    def latest_stamp(self, *stages: str) -> str:
        return self.over_events(stages, "max(lastupdated)")

    def count_rows(
        self, field: Field, equals: str | None = None, include_deleted: bool = False
    ) -> str:
        """Return SQL for the field's row count, optionally limited to rows whose value is exactly ``equals``."""
        return self.over_values(
            field, "count_if", lambda cell: cell.present, include_deleted, equals
        )

    def latest_row_stamp(self, field: Field, equals: str | None = None) -> str:
        """Return SQL for the latest ``lastupdated`` among the rows counted by ``count_rows``."""
        return self.over_values(field, "max", lambda cell: cell.stamp, equals=equals)

    def has(self, *stages: str) -> str:
        """Build a predicate that checks the enrollment has an event in each of ``stages``."""
        return " AND ".join(
            f"{self.count(stage)} > 0" for stage in dict.fromkeys(stages)
        )

    def first_event(self, stage: str) -> Visit:
        event = self.over_events([stage], f"min({build_visit_sort_key('lastupdated')})")
        return Visit(
            f"{event}.{EVENT}", f"{event}.executiondate", f"{event}.lastupdated"
        )

    def first(self, field: Field) -> Cell:
        """Return the field's value on the stage's first event, without falling back to later events."""
        return self.pick(EventScope.FIRST, field)

    def last(self, field: Field) -> Cell:
        """Return the field's value on the stage's last event, without falling back to earlier events."""
        return self.pick(EventScope.LAST, field)

    def earliest(self, field: Field) -> Cell:
        """Return the value from the stage's earliest event that has a row for ``field``."""
        return self.pick(EventScope.ALL, field)

    def pick(self, scope: EventScope, field: Field) -> Cell:
        """Return the value from the stage's earliest event within ``scope`` that has a row for ``field``."""
        self.fields_read.add(field)
        self._look_at([field.stage], include_deleted=False)
        row_expr = self._picks.row(scope, field.stage, field.code)
        return Cell(
            field,
            f"{row_expr} IS NOT NULL",
            lambda name: self._picks.column(row_expr, name),
        )

    def frame(self) -> DataFrame:
        """Compute the registered facts, returning one row per enrollment with an event that any fact uses."""
        events = stage_events(
            self.tracker, *sorted(self._stages), include_deleted=self._reads_deleted
        )
        if self._readings:
            events = with_values(
                self.tracker,
                events,
                **{name: source for source, name in self._readings.items()},
            )
        agg_exprs = [f"{sql} AS {name}" for sql, name in self._totals.items()] or [
            "count(*)"
        ]
        totals = events.groupBy(ENROLLMENT).agg(*map(F.expr, agg_exprs))
        return (
            totals.join(self._picks.frame(), ENROLLMENT, "left")
            if self._picks
            else totals
        )

    def select(self, where: str = "true", **columns: str) -> DataFrame:
        """Select the enrollment id and the given expressions over its facts. Each may reference earlier aliases."""
        select_exprs = (f"{sql} AS {name}" for name, sql in columns.items())
        return self.frame().filter(where).selectExpr(ENROLLMENT, *select_exprs)

    def _look_at(self, stages: Sequence[str], include_deleted: bool) -> None:
        self._stages.update(stages)
        self._reads_deleted |= include_deleted
