"""Select individual value rows per enrollment: choose the events first, then fetch only their rows."""

from enum import Enum, auto
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import is_in
from caseloom.operators.events import VISIT_ORDER, get_first_events, stage_events
from caseloom.operators.values import get_element_values
from caseloom.runtime.bitmap import Bitmap
from caseloom.runtime.broadcast import can_broadcast
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.tracker import Tracker


class EventScope(Enum):
    """Which of an enrollment's non-deleted events in a stage to select from."""

    FIRST = auto()
    LAST = auto()
    AFTER_FIRST = auto()
    ALL = auto()


_SCOPE_AGGREGATES = {EventScope.FIRST: "min", EventScope.LAST: "max"}


class ValueSelector:
    """Collects per-enrollment row lookups and resolves them all with one join to the value table."""

    def __init__(self, tracker: Tracker):
        self._tracker = tracker
        self._roles: dict[tuple[EventScope, str], int] = {}
        self._slots: dict[tuple[EventScope, str, str], int] = {}
        self._columns = {"value"}

    def __bool__(self) -> bool:
        return bool(self._slots)

    def row(self, scope: EventScope, stage: str, code: str) -> str:
        """Request the code's row from the first event in ``scope`` that has one, and return its struct column name."""
        self._roles.setdefault((scope, stage), len(self._roles))
        return f"pick_{self._slots.setdefault((scope, stage, code), len(self._slots))}"

    def column(self, row: str, name: str) -> str:
        """Return the SQL expression for a stored column of a selected row. Only requested columns are scanned."""
        self._columns.add(name)
        return f"{row}.{name}"

    def frame(self) -> DataFrame:
        """Return one row per enrollment that has any of the requested rows."""
        slot_clauses = " ".join(
            f"WHEN role = {self._roles[scope, stage]} AND {self._tracker.elements.among(code)} THEN {slot}"
            for (scope, stage, code), slot in self._slots.items()
        )
        events = self._events_with_roles()
        values = get_element_values(
            self._tracker, *(code for _, _, code in self._slots)
        )
        if self._tracker.bulky:
            # Even a very large enrollment has few candidate events, so shuffling the values may be avoidable.
            events = materialize(events)
            if can_broadcast(self._tracker.spark, events.count()):
                events = F.broadcast(events)
            elif event_bitmap := Bitmap.of(events.select(EVENT)):
                values = event_bitmap.keep(values)
        candidates = (
            values.join(events, EVENT)
            .selectExpr(
                "*",
                f"CASE {slot_clauses} END AS slot",
                f"struct({', '.join(sorted(self._columns))}) AS row",
            )
            .filter("slot IS NOT NULL")
        )
        # A first or last event has at most one distinct row per code, which bounds the collect_set size.
        first_last_slots = [
            slot
            for (scope, _, _), slot in self._slots.items()
            if scope in _SCOPE_AGGREGATES
        ]
        rows_by_slot = f"map_from_entries(collect_set(struct(slot, row)) FILTER (WHERE {is_in('slot', first_last_slots)}))"
        aggregates = (
            (
                f"{rows_by_slot}[{slot}] AS pick_{slot}"
                if slot in first_last_slots
                else f"min_by(row, {VISIT_ORDER}) FILTER (WHERE slot = {slot}) AS pick_{slot}"
            )
            for slot in self._slots.values()
        )
        return candidates.groupBy(ENROLLMENT).agg(*map(F.expr, aggregates))

    def _events_with_roles(self) -> DataFrame:
        """Return each candidate event once per matching (scope, stage) pair, identified by ``role``."""
        event_dfs = [
            self._events(scope, stage).selectExpr(
                ENROLLMENT, f"{role} AS role", EVENT, "executiondate"
            )
            for (scope, stage), role in self._roles.items()
            if scope not in _SCOPE_AGGREGATES
        ]
        if len(event_dfs) < len(self._roles):
            event_dfs.append(self._ends())
        return reduce(DataFrame.union, event_dfs)

    def _events(self, scope: EventScope, stage: str) -> DataFrame:
        events = stage_events(self._tracker, stage)
        if scope is EventScope.AFTER_FIRST:
            return events.join(
                get_first_events(self._tracker, stage), EVENT, "left_anti"
            )
        return events

    def _ends(self) -> DataFrame:
        requested = [
            (role, _SCOPE_AGGREGATES[scope], stage)
            for (scope, stage), role in self._roles.items()
            if scope in _SCOPE_AGGREGATES
        ]
        map_entries = ", ".join(
            f"{role}, {agg_func}({VISIT_ORDER}) FILTER (WHERE {self._tracker.stages.among(stage)})"
            for role, agg_func, stage in requested
        )
        return (
            stage_events(self._tracker, *(stage for _, _, stage in requested))
            .groupBy(ENROLLMENT)
            .agg(F.expr(f"map({map_entries}) AS ends"))
            .selectExpr(ENROLLMENT, "explode(ends) AS (role, event)")
            .filter("event IS NOT NULL")
            .select(ENROLLMENT, "role", f"event.{EVENT}", "event.executiondate")
        )
