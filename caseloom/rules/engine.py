"""Evaluate an ordered list of rules for all enrollments at once."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame

from caseloom.functions.literals import translate
from caseloom.operators.edits import apply_edits, raise_event_stamps
from caseloom.operators.events import stage_events
from caseloom.operators.facts import Field
from caseloom.operators.values import get_element_values
from caseloom.rules.case import Case, Rule, UnappliedWriteError
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, EVENTS, STAGE, VALUE_KEY
from caseloom.sources.tracker import Tracker

# A field that is parsed as a number, and the SQL predicate that validates its ``value``.
NumberCheck = tuple[Field, str]
SomeCase = TypeVar("SomeCase", bound=Case)


@dataclass(frozen=True)
class Derivation:
    """The upserts and deletes produced by a list of rules, and the validation checks for their numeric inputs."""

    changes: DataFrame
    number_checks: frozenset[NumberCheck]


def derive(tracker: Tracker, rules: Sequence[Rule]) -> Derivation:
    """Evaluate ``rules`` as if each one's changes were applied before the next one runs.

    The changes have one row per target event and code; a no-op rule produces no row.
    """
    *prior_passes, last_pass = plan_rule_passes(tracker, rules, Case)
    changes = reduce(
        DataFrame.union,
        [*(case.stored_changes for case in prior_passes), last_pass.changes()],
    )
    return Derivation(
        changes,
        frozenset().union(*(case.number_checks for case in (*prior_passes, last_pass))),
    )


def plan_rule_passes(
    tracker: Tracker, rules: Sequence[Rule], case_factory: Callable[[Tracker], SomeCase]
) -> list[SomeCase]:
    """Split ``rules`` into passes and return one case per pass, with that pass's writes recorded.

    Each pass reads the tables as updated by the previous passes. One pass is usually enough: a new one starts only
    when a rule aggregates over an earlier rule's output or reads session numbers.
    """
    case = case_factory(tracker)
    for index, rule in enumerate(rules):
        try:
            rule.apply_to(case)
        except UnappliedWriteError:
            (first_pass,) = plan_rule_passes(tracker, rules[:index], case_factory)
            return [
                first_pass,
                *plan_rule_passes(
                    _apply_pass(first_pass, rules[:index]), rules[index:], case_factory
                ),
            ]
    return [case]


def resolve_element_ids(
    tracker: Tracker, changes: DataFrame, codes: Iterable[str]
) -> DataFrame:
    """Add the element id column to ``changes``. All ``codes`` must exist in the metadata."""
    return changes.selectExpr(
        "*",
        f"{translate('code', tracker.elements.require(codes), 'BIGINT')} AS {ELEMENT}",
    )


def malformed_numbers(
    tracker: Tracker, checks: Iterable[NumberCheck], include_deleted: bool = False
) -> DataFrame:
    """Return the values that rules treat as null because they cannot be parsed as numbers."""
    sorted_checks = sorted(checks, key=str)
    filters = [
        (field.stage, f"{tracker.elements.among(field.code)} AND NOT {check}")
        for field, check in sorted_checks
    ]
    candidates = get_element_values(
        tracker, *(field.code for field, _ in sorted_checks)
    ).filter(_any_sql(p for _, p in filters))
    events = stage_events(
        tracker, *(stage for stage, _ in filters), include_deleted=include_deleted
    )
    return (
        candidates.select(*VALUE_KEY, "value")
        .distinct()
        .join(events.select(EVENT, ENROLLMENT, STAGE), EVENT)
        .filter(
            _any_sql(
                f"{tracker.stages.among(stage)} AND {predicate}"
                for stage, predicate in filters
            )
        )
        .select(ENROLLMENT, *VALUE_KEY, "value")
    )


def _apply_pass(case: Case, rules: Sequence[Rule]) -> Tracker:
    tracker = case.tracker
    changes = case.stored_changes
    return tracker.with_rows(
        raise_event_stamps(tracker.events, changes).select(*EVENTS.columns),
        apply_edits(
            tracker.values,
            resolve_element_ids(tracker, changes, (rule.target.code for rule in rules)),
        ),
    )


def _any_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"
