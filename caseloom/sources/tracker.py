"""A single interface to the six tracker tables that resolves uids and codes to ids."""

import copy
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.literals import literal, is_in, translate
from caseloom.runtime.keys import KeySet, Lookup
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.skew import HotKeys
from caseloom.schema import (
    ELEMENTS,
    ENROLLMENT,
    ENROLLMENTS,
    EVENT,
    EVENTS,
    PROGRAMS,
    STAGES,
    VALUES,
    Table,
)

_PRELOADED_NAMES = 20_000


class UnresolvedName(LookupError):
    """A required uid or code is missing or ambiguous."""


class Dimension:
    """A dimension table of ids and names.

    Resolving names before building a plan replaces joins with literal filters that are pushed down to the
    Parquet scan. Names are preloaded up to a limit; larger tables fall back to one lookup per name.
    """

    def __init__(self, table: Table, read: Callable[[Table], DataFrame]):
        self._table = table
        self._read = read
        self._id, self._name = table.columns
        self._preloaded: list[tuple[int, str]] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        return self._read(self._table).select(self._id, self._name)

    @property
    def lookup(self) -> DataFrame:
        """The lookup table for joins, with a broadcast hint if it is small enough to preload in full."""
        return (
            F.broadcast(self.rows)
            if len(self.preload()) < _PRELOADED_NAMES
            else self.rows
        )

    def find(self, name: str) -> int | None:
        """Return the id of the row with exactly this name, or None if there is no match."""
        preloaded = self.preload()
        if len(preloaded) < _PRELOADED_NAMES:
            matches = [row for row in preloaded if row[1] == name]
        else:
            matches = self.rows.filter(f"{self._name} = {literal(name)}").take(2)
        if len(matches) > 1:
            raise UnresolvedName(
                f"{self._table.name} has several rows with {self._name} {name}"
            )
        return matches[0][0] if matches else None

    def known(self, names: Iterable[str]) -> dict[str, int]:
        """Map ``names`` to ids, skipping unknown names."""
        return {
            name: row_id for name in names if (row_id := self.find(name)) is not None
        }

    def require(self, names: Iterable[str]) -> dict[str, int]:
        """Map ``names`` to ids, raising ``UnresolvedName`` if any is missing."""
        required_names = sorted(set(names))
        ids = self.known(required_names)
        if missing := [name for name in required_names if name not in ids]:
            raise UnresolvedName(
                f"{self._table.name} has no {self._name} {', '.join(missing)}"
            )
        return ids

    def among(self, *names: str) -> str:
        """Build a SQL predicate that matches the ids of ``names``. Unknown names match nothing."""
        return is_in(self._id, self.known(names).values())

    def name_among(self, *names: str) -> str:
        """Build a SQL expression that maps the id column to its name, for the given ``names`` only."""
        return translate(
            self._id,
            {row_id: name for name, row_id in self.known(names).items()},
            "STRING",
        )

    def preload(self) -> list[tuple[int, str]]:
        """Return up to ``_PRELOADED_NAMES`` (id, name) pairs, cached after the first call."""
        if self._preloaded is None:
            self._preloaded = self.rows.take(_PRELOADED_NAMES)
        return self._preloaded


class Tracker:
    """Lazily loaded programs, stages, elements, enrollments, events and values.

    ``look_up`` reads only the rows that match given keys, for sources with efficient key lookups. ``bulky`` marks
    a tracker that is filtered to a subset of cases but has too many events to broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        look_up: Callable[[Table, Lookup], DataFrame] | None = None,
    ):
        self.spark = spark
        self.bulky = False
        self.programs = Dimension(PROGRAMS, read)
        self.stages = Dimension(STAGES, read)
        self.elements = Dimension(ELEMENTS, read)
        self._read = read
        self._look_up = look_up

    @cached_property
    def enrollments(self) -> DataFrame:
        return self._read(ENROLLMENTS)

    @cached_property
    def events(self) -> DataFrame:
        return self._read(EVENTS)

    @cached_property
    def values(self) -> DataFrame:
        """The value rows as stored, including duplicates."""
        return self._read(VALUES)

    def enrollments_of(self, keys: KeySet) -> DataFrame:
        """Return the enrollments with these ids. No job copies this table, so id ranges are pushed down to its scan."""
        return keys.narrow(keys.spans.narrow(self.enrollments, ENROLLMENT))

    def events_of(self, keys: Lookup) -> DataFrame:
        """Return the events that match the given event or enrollment ids, or were updated after a given time."""
        return (
            self._look_up(EVENTS, keys) if self._look_up else keys.narrow(self.events)
        )

    def values_of(self, keys: KeySet) -> DataFrame:
        """Return the value rows that match the given event ids or full composite keys."""
        return (
            self._look_up(VALUES, keys) if self._look_up else keys.narrow(self.values)
        )

    @cached_property
    def hot_enrollments(self) -> HotKeys:
        """Skewed enrollments with too many events for one task, such as a catch-all for walk-in patients."""
        return HotKeys.find(self.events, [ENROLLMENT])

    def prepared(self) -> "Tracker":
        """Preload the dimensions concurrently, which a long job would otherwise load sequentially, and return self."""
        run_concurrently(
            self.spark,
            self.programs.preload,
            self.stages.preload,
            self.elements.preload,
        )
        return self

    def join_cases(
        self, events_df: DataFrame, cases_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join event rows to one row per enrollment, distributing skewed enrollments across tasks."""
        return self.hot_enrollments.join(events_df, cases_df, how, spread_by=EVENT)

    def with_rows(
        self, events: DataFrame, values: DataFrame, bulky: bool = False
    ) -> "Tracker":
        """Return a copy that uses a subset or later version of the events and values, reusing cached lookups."""
        tracker = copy.copy(self)
        tracker.events, tracker.values, tracker.bulky, tracker._look_up = (
            events,
            values,
            bulky,
            None,
        )
        return tracker
