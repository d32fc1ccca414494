"""Select the enrollments that a job processes, and filter the tables to them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.keys import After, KeySet
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import HotKeys
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.tracker import Tracker

# Initial watermark for change detection when the run log is empty.
DEFAULT_WATERMARK = datetime(2000, 1, 1)


def read_watermark(run_log: DataFrame) -> datetime:
    """Return the change detection watermark: the latest logged start time, regardless of run id."""
    return run_log.selectExpr("max(executiondate)").first()[0] or DEFAULT_WATERMARK


def get_program_enrollments(tracker: Tracker, program: str) -> DataFrame:
    """Return the ids of a program's enrollments."""
    return tracker.enrollments.filter(tracker.programs.among(program)).select(
        ENROLLMENT
    )


def in_program(tracker: Tracker, per_case: DataFrame, program: str) -> DataFrame:
    """Filter a per-enrollment aggregate to the enrollments in ``program``."""
    return per_case.join(
        get_program_enrollments(tracker, program), ENROLLMENT, "left_semi"
    )


def enrolled_in(tracker: Tracker, cases: DataFrame, program: str) -> DataFrame:
    """Return the ids in ``cases`` that belong to ``program``. A key lookup avoids shuffling other enrollments."""
    matched = tracker.enrollments_of(KeySet.of(cases.select(ENROLLMENT).dropna()))
    return matched.filter(tracker.programs.among(program)).select(ENROLLMENT)


def changed_enrollments(
    tracker: Tracker, program: str, watermark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return a program's enrollments with any event, deleted or not, updated strictly after ``watermark``."""
    changed = (
        tracker.events_of(After("lastupdated", watermark))
        .groupBy(ENROLLMENT)
        .agg(
            F.expr("count(*) AS changed_events"),
            F.expr("max(lastupdated) AS latest_change"),
        )
    )
    return in_program(tracker, changed, program)


def get_enrollments_for_events(event_keys: KeySet, *snapshots: Tracker) -> DataFrame:
    """Return the distinct enrollment ids associated with ``event_keys`` in any of the ``snapshots``."""
    enrollment_dfs = (
        tracker.events_of(event_keys).select(ENROLLMENT) for tracker in snapshots
    )
    return reduce(DataFrame.union, enrollment_dfs).distinct()


@dataclass(frozen=True)
class CaseSelection:
    """The keys of the selected ``enrollments`` and their ``events``, and a ``tracker`` filtered to their rows."""

    enrollments: KeySet
    events: KeySet
    tracker: Tracker


def select_cases(
    tracker: Tracker, enrollments: DataFrame, codes: Sequence[str] | None = None
) -> CaseSelection:
    """Filter ``tracker`` to ``enrollments``, and its values to the element ``codes`` if provided.

    The events, and the values for ``codes``, are read once and materialized, so the cost of downstream reads scales
    with the selection rather than the full tables.
    """
    enrollment_keys = KeySet.of(enrollments.select(ENROLLMENT))
    events = materialize(tracker.events_of(enrollment_keys))
    event_keys = KeySet.of_stored(events.select(EVENT))
    values = tracker.values_of(event_keys)
    if codes is not None:
        values = materialize(values.filter(tracker.elements.among(*codes)))
    filtered_tracker = tracker.with_rows(events, values, bulky=not event_keys.few)
    filtered_tracker.hot_enrollments = HotKeys.find(
        events, [ENROLLMENT], event_keys.size
    )
    return CaseSelection(enrollment_keys, event_keys, filtered_tracker)


def select_due_cases(
    tracker: Tracker,
    program: str,
    watermark: datetime | None,
    codes: Sequence[str] | None = None,
    also: DataFrame | None = None,
) -> CaseSelection:
    """Select a program's cases that have an event updated after ``watermark`` or are listed in ``also``.

    If ``watermark`` is None, select all of the program's cases.
    """
    if watermark is None:
        return select_cases(tracker, get_program_enrollments(tracker, program), codes)
    changed = tracker.events_of(After("lastupdated", watermark)).select(ENROLLMENT)
    candidates = (
        changed if also is None else changed.union(also.select(ENROLLMENT))
    ).distinct()
    # The default watermark selects nearly every case, so a key lookup would save no work.
    filter_by_program = enrolled_in if watermark > DEFAULT_WATERMARK else in_program
    return select_cases(tracker, filter_by_program(tracker, candidates, program), codes)
