"""Range join of timestamps to periods, implemented as a binned equi-join."""

from pyspark.sql import DataFrame

from caseloom.functions.literals import literal
from caseloom.functions.times import to_ordinal_minutes
from caseloom.runtime.broadcast import broadcast_if_small

# Bin widths in minutes, each 32 times the previous one. The widest exceeds the full calendar range.
_BIN_WIDTHS = [32**level for level in range(8)]


def join_periods(
    df: DataFrame, time: str, periods: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each row to the period with ``start < time <= end``. The periods must not overlap.

    Periods may last seconds or decades, so no single bin width suits them all. Each period uses the smallest
    width that is at least its duration, so it overlaps at most two bins and shares them with few other
    periods. Each row probes one bin for every width in use.
    """
    start_minute = to_ordinal_minutes(start)
    end_minute = to_ordinal_minutes(end)
    width_clauses = " ".join(
        f"WHEN {end_minute} - {start_minute} <= {width} THEN {literal(width)}"
        for width in _BIN_WIDTHS
    )
    binned = (
        periods.filter(f"{start} < {end}")
        .selectExpr("*", f"CASE {width_clauses} END AS _width")
        .selectExpr(
            "*",
            f"explode(sequence({start_minute} DIV _width, {end_minute} DIV _width)) AS _cell",
        )
    )
    widths = (
        sorted(width for (width,) in binned.select("_width").distinct().collect())
        or _BIN_WIDTHS[:1]
    )
    probes = (
        df.selectExpr("*", f"{to_ordinal_minutes(time)} AS _minute")
        .selectExpr("*", f"explode(array({', '.join(map(literal, widths))})) AS _width")
        .selectExpr("*", "_minute DIV _width AS _cell")
    )
    matched = probes.join(broadcast_if_small(binned), ["_width", "_cell"]).filter(
        f"{time} > {start} AND {time} <= {end}"
    )
    return matched.drop("_minute", "_width", "_cell")
