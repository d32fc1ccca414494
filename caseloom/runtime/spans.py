"""Summarize a key set of any size as a bounded list of intervals, used for data skipping."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caseloom.functions.literals import literal
from caseloom.functions.times import to_date

LAST_POSITION = 2**63 - 1
_MAX_SPANS = 20_000
_MAX_SPANS_IN_SQL = 48
# Above this many positions, most pages are read whichever gaps are excluded, and a long predicate adds per-row cost.
_CROWDED_POSITIONS = 10 * _MAX_SPANS_IN_SQL
_CROWDED_SPANS_IN_SQL = 4
# Numbers of low-order key bits to drop, tried in order. The last yields at most 256 spans.
_COARSENING_SHIFTS = (0, 4, 8, 12, 16, 24, 32, 56)


def position(rows: DataFrame, column: str) -> str:
    """Return SQL that maps ``column`` to an order-preserving integer: the id itself, or a timestamp's epoch day."""
    return (
        f"bigint(unix_date({to_date(column)}))"
        if dict(rows.dtypes)[column] == "timestamp_ntz"
        else column
    )


@dataclass(frozen=True)
class Spans:
    """Disjoint intervals of key positions in ascending order, each given by its inclusive bounds."""

    ends: list[tuple[int, int]]

    @classmethod
    def covering(cls, rows: DataFrame, column: str, size: int = 0) -> "Spans":
        """Build spans that cover every value of ``column``: exact values if there are few, otherwise coarser buckets.

        Gaps are preserved, so a distant outlier such as one old key does not widen a lookup to the whole table. Pass
        the key count as ``size`` to skip granularities that would be too fine for that many keys.
        """
        for shift in (
            shift for shift in _COARSENING_SHIFTS if size >> shift <= _MAX_SPANS
        ):
            buckets = (
                rows.selectExpr(f"shiftright({position(rows, column)}, {shift})")
                .distinct()
                .take(_MAX_SPANS + 1)
            )
            if len(buckets) <= _MAX_SPANS:
                break
        return cls(
            sorted(
                (bucket << shift, ((bucket + 1) << shift) - 1) for (bucket,) in buckets
            )
        )

    def touch(self, low: int, high: int) -> bool:
        """Return whether any span overlaps the inclusive range from ``low`` to ``high``."""
        index = bisect_left(self.ends, low, key=lambda span: span[1])
        return index < len(self.ends) and self.ends[index][0] <= high

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter ``rows`` to a superset of the spans: the pushdown predicate excludes only the widest gaps."""
        spans = self.ends
        position_sql = position(rows, column)
        if not spans:
            return rows.filter("false")
        use_coarse_filter = (
            sum(last - first + 1 for first, last in spans) > _CROWDED_POSITIONS
        )
        max_gaps = (
            _CROWDED_SPANS_IN_SQL if use_coarse_filter else _MAX_SPANS_IN_SQL
        ) - 1
        widest_gaps = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )[:max_gaps]
        splits = [
            0,
            *sorted(i for i in widest_gaps if spans[i - 1][1] + 1 < spans[i][0]),
            len(spans),
        ]
        bounds = (
            (literal(spans[start][0]), literal(spans[end - 1][1]))
            for start, end in zip(splits, splits[1:])
        )
        return rows.filter(
            " OR ".join(
                f"({position_sql} >= {low} AND {position_sql} <= {high})"
                for low, high in bounds
            )
        )
