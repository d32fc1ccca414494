"""Row-level lineage from derived values to their source value rows.

Rules do not declare their sources. Inputs are recorded as each rule reads them from its case, so the lineage stays
in sync with the calculation and new rule types are traced without extra code.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal, named_struct
from caseloom.operators.facts import Cell, Field
from caseloom.operators.picks import EventScope
from caseloom.operators.values import stage_values
from caseloom.rules.case import Case, Rule, Write
from caseloom.rules.engine import plan_rule_passes
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import HotKeys
from caseloom.schema import ENROLLMENT, EVENT, Table
from caseloom.sources.parquet import create_empty_df
from caseloom.sources.tracker import Tracker

_RESULT_COLUMNS = {
    ENROLLMENT: "bigint",
    EVENT: "bigint",
    "code": "string",
    "value": "string",
}
_SOURCE_COLUMNS = {
    "source_event": "bigint",
    "source_code": "string",
    "source_value": "string",
    "source_origin": "string",
}
LINEAGE = Table(
    "lineage",
    _RESULT_COLUMNS | _SOURCE_COLUMNS,
    (EVENT, "code", "source_event", "source_code"),
)


def direct_sources(tracker: Tracker, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per (upsert, input value row) pair of ``rules``, including null and malformed inputs.

    ``source_origin`` is ``derived`` if an earlier rule upserted the input row, otherwise ``stored``. Results computed
    only from events, such as a visit count, have no lineage rows.
    """
    lineage = create_empty_df(tracker.spark, LINEAGE)
    prior_passes = []
    for case in plan_rule_passes(tracker, rules, _TracedCase):
        sources = case.sources()
        lineage = lineage.union(
            _mark_derived_sources(sources, prior_passes) if prior_passes else sources
        )
        prior_passes.append(case)
    return lineage


def root_sources(lineage: DataFrame) -> DataFrame:
    """Traverse a materialized ``direct_sources`` table to find the sources that have no upstream sources.

    ``via`` lists the codes of the intermediate derived values. A row reachable by several paths appears once per path.
    The number of iterations equals the length of the longest rule dependency chain.
    """
    join_keys = ["source_event", "source_code"]
    upstream = lineage.selectExpr(
        f"{EVENT} AS source_event",
        "code AS source_code",
        f"struct({', '.join(_SOURCE_COLUMNS)}) AS behind",
    )
    traceable_keys = upstream.selectExpr(*join_keys, "true AS traceable").distinct()
    hot_keys = HotKeys.find(upstream, join_keys)
    frontier = lineage.selectExpr("*", "CAST(array() AS ARRAY<STRING>) AS via")
    roots = []
    while True:
        derived = materialize(
            frontier.filter("source_origin = 'derived'").join(
                traceable_keys, join_keys, "left"
            )
        )
        roots += [
            frontier.filter("source_origin = 'stored'"),
            derived.filter("traceable IS NULL").select(frontier.columns),
        ]
        if derived.filter("traceable").isEmpty():
            return reduce(DataFrame.union, roots)
        joined = hot_keys.join(
            upstream, derived, "inner", spread_by="behind.source_event"
        )
        frontier = joined.selectExpr(
            *_RESULT_COLUMNS, "behind.*", "array_append(via, source_code) AS via"
        )


class _AggregateInput(NamedTuple):
    """The input rows of an aggregate: all rows of a field, or only those whose value matches ``equals``."""

    field: Field
    equals: str | None
    include_deleted: bool

    @property
    def condition(self) -> str:
        field_filter = f"stage_uid = {literal(self.field.stage)} AND code = {literal(self.field.code)}"
        value_filter = Cell(self.field, present="true", column=str).matches(self.equals)
        return f"{field_filter} AND {value_filter} AND {'true' if self.include_deleted else 'live'}"


@dataclass
class _RuleInputs:
    """One rule's inputs: individual ``cells``, each with a SQL flag for whether it was upserted, and aggregated ``rows``."""

    cells: list[tuple[Cell, str]] = field(default_factory=list)
    rows: list[_AggregateInput] = field(default_factory=list)

    @property
    def single_sources(self) -> str:
        """SQL for an array of the cells that exist and are not already covered by the aggregated rows."""
        entries = [
            f"CAST(NULL AS STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in _SOURCE_COLUMNS.items())}>)"
        ]
        for cell, is_upserted in self.cells:
            dedup_filters = (
                f"({cell.matches(agg.equals)}) IS NOT TRUE"
                for agg in self.rows
                if agg.field == cell.field
            )
            source = named_struct(
                source_event=cell.column(EVENT),
                source_code=literal(cell.field.code),
                source_value=cell.text,
                source_origin=f"IF({is_upserted}, 'derived', 'stored')",
            )
            entries.append(
                f"IF({' AND '.join([cell.present, *dedup_filters])}, {source}, NULL)"
            )
        return f"array_distinct(array_compact(array({', '.join(entries)})))"


class _TracedCase(Case):
    def __init__(self, tracker: Tracker):
        super().__init__(tracker)
        self._reads = _RuleInputs()
        self._reads_for: dict[Field, _RuleInputs] = {}

    def pick(self, scope: EventScope, field: Field) -> Cell:
        cell = super().pick(scope, field)
        self._reads.cells.append(
            (cell, self._steps[field].upserts if field in self._steps else "false")
        )
        return cell

    def over_values(
        self,
        field: Field,
        agg_func: str,
        value_expr: Callable[[Cell], str],
        include_deleted: bool = False,
        equals: str | None = None,
    ) -> str:
        self._reads.rows.append(_AggregateInput(field, equals, include_deleted))
        return super().over_values(field, agg_func, value_expr, include_deleted, equals)

    def record(self, target: Field, write: Write) -> None:
        super().record(target, write)
        if self._reads.cells or self._reads.rows:
            self._reads_for[target], self._reads = self._reads, _RuleInputs()

    def sources(self) -> DataFrame:
        """Return the lineage of this case's upserts. Rows written by an earlier pass are labelled as stored."""
        if not self._reads_for:
            return create_empty_df(self.tracker.spark, LINEAGE)
        result_structs = [
            named_struct(
                **{EVENT: self._steps[target].upserted(EVENT)},
                code=literal(target.code),
                value=self._steps[target].upserted("value"),
                singles=inputs.single_sources,
            )
            for target, inputs in self._reads_for.items()
        ]
        case_results = materialize(
            self.frame().selectExpr(
                ENROLLMENT, f"array({', '.join(result_structs)}) AS results"
            )
        )
        sources = case_results.selectExpr(ENROLLMENT, "inline(results)").selectExpr(
            *_RESULT_COLUMNS, "inline(singles)"
        )
        if any(inputs.rows for inputs in self._reads_for.values()):
            sources = sources.union(self._aggregated_sources(case_results))
        return sources.filter(f"{EVENT} IS NOT NULL")

    def _aggregated_sources(self, case_results: DataFrame) -> DataFrame:
        """Join aggregate input rows to their results without collecting them per case, so large cases stay distributed."""
        agg_inputs = [
            (index, agg)
            for index, inputs in enumerate(self._reads_for.values())
            for agg in inputs.rows
        ]
        stages, codes = zip(
            *((agg.field.stage, agg.field.code) for _, agg in agg_inputs)
        )
        values = stage_values(
            self.tracker,
            stages,
            codes,
            any(agg.include_deleted for _, agg in agg_inputs),
            ["value"],
        )
        rule_indexes = ", ".join(
            f"IF({agg.condition}, {index}, NULL)"
            for index, agg in dict.fromkeys(agg_inputs)
        )
        source_df = values.selectExpr(
            ENROLLMENT,
            EVENT,
            "struct(code, value) AS source",
            f"explode(array_distinct(array_compact(array({rule_indexes})))) AS reader",
        )
        return self.tracker.join_cases(source_df, case_results).selectExpr(
            ENROLLMENT,
            *(f"results[reader].{name}" for name in (EVENT, "code", "value")),
            EVENT,
            "source.*",
            "'stored'",
        )


def _mark_derived_sources(
    sources: DataFrame, prior_passes: Sequence[Case]
) -> DataFrame:
    """Mark the sources upserted by ``prior_passes`` as derived."""
    upserts = reduce(
        DataFrame.union, (case.stored_changes for case in prior_passes)
    ).filter("op = 'upsert'")
    upserted_keys = upserts.selectExpr(
        f"{EVENT} AS source_event", "code AS source_code", "'derived' AS origin"
    )
    joined = sources.join(upserted_keys, ["source_event", "source_code"], "left")
    return joined.withColumn(
        "source_origin", F.coalesce("origin", "source_origin")
    ).select(*LINEAGE.columns)
