"""Program-independent rules, parameterized by stages and codes."""

from dataclasses import dataclass

from caseloom.functions.numbers import MAX_DIGITS, format_decimal, ratio
from caseloom.functions.times import days_between, latest
from caseloom.operators.facts import Cell, Field
from caseloom.rules.case import Case, CaseRule, Rule, Write


@dataclass(frozen=True, kw_only=True)
class CopyFirst(CaseRule):
    """Copy the value from the source stage's first event, or delete the target if that event has no value."""

    source: Field

    def decide(self, case: Case) -> Write:
        return Write.copy(case.first(self.source), when=case.has(self.source.stage))


@dataclass(frozen=True, kw_only=True)
class CopyLast(CaseRule):
    """Copy the value from the source stage's last event, or delete the target if that event has no value."""

    source: Field

    def decide(self, case: Case) -> Write:
        return Write.copy(case.last(self.source), when=case.has(self.source.stage))


@dataclass(frozen=True, kw_only=True)
class DaysBetween(CaseRule):
    """Compute the calendar days between the first events of two stages. No-op if either date is missing."""

    start_stage: str
    end_stage: str

    def decide(self, case: Case) -> Write:
        start = case.first_event(self.start_stage)
        end = case.first_event(self.end_stage)
        days = days_between(start.date, end.date)
        return Write(days, latest(start.stamp, end.stamp), when=f"{days} IS NOT NULL")

    def named_stages(self) -> list[str]:
        return [self.start_stage, self.end_stage, self.target.stage]


@dataclass(frozen=True, kw_only=True)
class FirstMinusLast(CaseRule):
    """Compute one field's first-event value minus another's last-event value. Delete the target if either is missing."""

    first: Field
    last: Field

    def decide(self, case: Case) -> Write:
        has_both_stages = case.has(self.first.stage, self.last.stage)
        return build_difference_write(
            case, case.first(self.first), case.last(self.last), when=has_both_stages
        )


@dataclass(frozen=True, kw_only=True)
class Ratio(CaseRule):
    """Divide two first-event values, writing 0 for a zero denominator. Delete the target if either is missing.

    ``digits`` is the maximum number of digits before the decimal point. Increase it if an input is a computed total.
    """

    numerator: Field
    denominator: Field
    digits: int = MAX_DIGITS

    def decide(self, case: Case) -> Write:
        numerator = case.first(self.numerator)
        denominator = case.first(self.denominator)
        return Write(
            format_decimal(
                ratio(
                    case.number(numerator, self.digits),
                    case.number(denominator, self.digits),
                )
            ),
            latest(numerator.stamp, denominator.stamp),
            when=case.has(self.numerator.stage, self.denominator.stage),
        )


@dataclass(frozen=True, kw_only=True)
class CountEvents(CaseRule):
    """Count the events in ``stages``. A count of zero is also written, with a null timestamp."""

    stages: tuple[str, ...]

    def decide(self, case: Case) -> Write:
        return Write(case.count(*self.stages), case.latest_stamp(*self.stages))

    def named_stages(self) -> list[str]:
        return [*self.stages, self.target.stage]


@dataclass(frozen=True, kw_only=True)
class CountValues(CaseRule):
    """Count source rows, optionally only exact matches of ``equals``. Only counted rows determine the timestamp."""

    source: Field
    equals: str | None = None

    def decide(self, case: Case) -> Write:
        return Write(
            case.count_rows(self.source, self.equals),
            case.latest_row_stamp(self.source, self.equals),
        )


@dataclass(frozen=True, kw_only=True)
class AnyValue(CaseRule):
    """Write ``'true'`` if a source row exists (exactly matching ``equals``, if set), otherwise ``'false'``."""

    source: Field
    equals: str | None = None

    def decide(self, case: Case) -> Write:
        has_match = f"{case.count_rows(self.source, self.equals)} > 0"
        return Write(has_match, case.latest_row_stamp(self.source, self.equals))


@dataclass(frozen=True, kw_only=True)
class SumValues(CaseRule):
    """Sum the source's integers, or delete the target if there are none. All source rows determine the timestamp."""

    source: Field

    def decide(self, case: Case) -> Write:
        total = case.over_values(self.source, "sum", case.integer)
        return Write(total, case.latest_row_stamp(self.source))


@dataclass(frozen=True, kw_only=True)
class NumberEvents(Rule):
    """Write the session number to every non-deleted event of the target stage."""

    def apply_to(self, case: Case) -> None:
        case.record_numbering(self.target)


def build_difference_write(
    case: Case, minuend: Cell, subtrahend: Cell, when: str
) -> Write:
    """Build a write of ``minuend - subtrahend`` that uses the later of their timestamps."""
    value = format_decimal(f"{case.number(minuend)} - {case.number(subtrahend)}")
    return Write(value, latest(minuend.stamp, subtrahend.stamp), when)
