"""Ordered rule sets for a program, declared in Python or JSON.

In JSON, a rule is identified by its kind, and a field is written as ``"<stage uid>.<element code>"``::

    {"program": "GroupCare01",
     "rules": [{"rule": "count_events", "stages": ["GrpSession1"], "target": "GrpClosure1.TK_GR3"}]}
"""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, fields
from importlib import resources
from typing import Any

from caseloom.operators.facts import Field
from caseloom.rules import clinical, generic
from caseloom.rules.case import Rule
from caseloom.sources.tracker import Tracker

RULE_KINDS: dict[str, type[Rule]] = {
    "copy_first": generic.CopyFirst,
    "copy_last": generic.CopyLast,
    "days_between": generic.DaysBetween,
    "first_minus_last": generic.FirstMinusLast,
    "ratio": generic.Ratio,
    "count_events": generic.CountEvents,
    "count_values": generic.CountValues,
    "any_value": generic.AnyValue,
    "sum_values": generic.SumValues,
    "number_events": generic.NumberEvents,
    "followup_count": clinical.FollowupCount,
    "session_mode": clinical.SessionMode,
    "total_beneficiaries": clinical.TotalBeneficiaries,
    "condition_at_exit": clinical.ConditionAtExit,
}


class InvalidPackError(ValueError):
    """A rule pack declaration is incomplete or inconsistent."""


@dataclass(frozen=True)
class RulePack:
    """The ordered rules for one program. Later rules can read the output of earlier ones.

    Target codes must always exist in the metadata. A ``strict`` pack requires all other referenced names to exist
    too. Otherwise, unknown names match no data, which supports installations that do not collect every input.
    """

    program: str
    rules: tuple[Rule, ...]
    strict: bool = True

    def __post_init__(self):
        if not self.rules:
            raise InvalidPackError("a pack needs at least one rule")
        target_counts = Counter(rule.target for rule in self.rules)
        if duplicate_targets := [
            str(target) for target, count in target_counts.items() if count > 1
        ]:
            raise InvalidPackError(
                f"several rules write {', '.join(duplicate_targets)}"
            )

    @classmethod
    def from_json(cls, text: str) -> "RulePack":
        match json.loads(text):
            case {"program": str(program), "rules": list(rules), **rest} if set(
                rest
            ) <= {"strict"}:
                return cls(program, tuple(map(_parse_rule, rules)), **rest)
        raise InvalidPackError(
            "a pack has a 'program', a list of 'rules' and optionally 'strict'"
        )

    @classmethod
    def bundled(cls, name: str) -> "RulePack":
        """Load a JSON rule pack bundled with the library."""
        return cls.from_json(
            (resources.files(__package__) / "packs" / f"{name}.json").read_text()
        )

    @property
    def target_codes(self) -> list[str]:
        return sorted({rule.target.code for rule in self.rules})

    @property
    def codes(self) -> list[str]:
        return sorted(
            {field.code for rule in self.rules for field in rule.named_fields()}
        )

    @property
    def stages(self) -> list[str]:
        return sorted({stage for rule in self.rules for stage in rule.named_stages()})

    def rules_for(self, *codes: str) -> tuple[Rule, ...]:
        """Return the rules that target any of ``codes``, in declaration order."""
        return tuple(rule for rule in self.rules if rule.target.code in codes)

    def check(self, tracker: Tracker) -> None:
        """Raise if a required element, stage or program is missing from the tracker metadata."""
        tracker.elements.require(self.codes if self.strict else self.target_codes)
        if self.strict:
            tracker.stages.require(self.stages)
            tracker.programs.require([self.program])


def _parse_rule(declaration: Mapping[str, Any]) -> Rule:
    parameters = dict(declaration)
    rule_cls = RULE_KINDS.get(parameters.pop("rule", None))
    if rule_cls is None:
        raise InvalidPackError(
            f"{declaration}: 'rule' must be one of {', '.join(RULE_KINDS)}"
        )
    parameter_types = {parameter.name: parameter.type for parameter in fields(rule_cls)}
    try:
        return rule_cls(
            **{
                name: _parse_parameter(parameter_types.get(name, object), value)
                for name, value in parameters.items()
            }
        )
    except TypeError as error:
        raise InvalidPackError(f"{declaration}: {error}") from error


def _parse_parameter(expected_type: Any, value: Any) -> Any:
    if expected_type is Field:
        stage, _, code = str(value).partition(".")
        if not (isinstance(value, str) and stage and code):
            raise TypeError(
                f"{value!r} is not of the form '<stage uid>.<element code>'"
            )
        return Field(stage, code)
    if expected_type == tuple[str, ...]:
        if not (
            isinstance(value, list)
            and value
            and all(isinstance(item, str) for item in value)
        ):
            raise TypeError(f"{value!r} is not a list of names")
        return tuple(value)
    if not isinstance(value, expected_type):
        raise TypeError(f"{value!r} has the wrong type")
    return value
