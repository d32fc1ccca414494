"""Render Python values and collections as Spark SQL expressions."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

Scalar = None | bool | int | float | str | date | datetime


def literal(value: Scalar) -> str:
    """Render ``value`` as a SQL literal. Strings are escaped, and timestamps get no time zone conversion."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case int():
            return f"{value}L"
        case float():
            return f"{float(value)!r}D"
        case str():
            return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
        case datetime(tzinfo=None):
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case datetime():
            raise ValueError(f"tracker times carry no zone, but {value} has one")
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {value!r}")


def is_in(column: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate on ``column``; false if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{column} IN ({values_sql})" if values_sql else "false"


def translate(column: str, mapping: Mapping[Scalar, Scalar], result_type: str) -> str:
    """Build a ``CASE`` expression that looks up ``column`` in ``mapping``; null for unmapped keys."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    case_expr = f"CASE {column} {when_clauses} END" if when_clauses else "NULL"
    return f"CAST({case_expr} AS {result_type})"


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
