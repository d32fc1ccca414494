"""Strict parsing and formatting of numbers stored as strings.

All data elements share one string column, which holds free-text input from staff. Malformed numbers
parse to null instead of failing the run; the jobs report these values separately.
"""

from caseloom.functions.literals import literal

MAX_DIGITS = 9
DECIMAL_SCALE = 6


def is_integer(text: str) -> str:
    """Check whether ``text`` is an optionally signed integer, allowing leading and trailing spaces."""
    return _full_match(text, f"[+-]?[0-9]{{1,{MAX_DIGITS}}}")


def is_number(text: str, digits: int = MAX_DIGITS) -> str:
    """Like ``is_integer``, but allow up to six decimal places."""
    return _full_match(
        text, rf"[+-]?[0-9]{{1,{digits}}}(\.[0-9]{{1,{DECIMAL_SCALE}}})?"
    )


def integer(text: str) -> str:
    """Parse ``text`` as an integer; null if invalid. ``'3.0'`` is not a valid integer."""
    return f"IF({is_integer(text)}, try_cast({text} AS INT), NULL)"


def number(text: str, digits: int = MAX_DIGITS) -> str:
    """Parse ``text`` as an exact decimal; null if invalid."""
    return f"IF({is_number(text, digits)}, try_cast({text} AS DECIMAL({digits + DECIMAL_SCALE}, {DECIMAL_SCALE})), NULL)"


def boolean(text: str) -> str:
    """Parse the exact strings ``'true'`` and ``'false'`` as booleans; null for anything else."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def format_decimal(value: str) -> str:
    """Format a decimal in plain notation without trailing zeros: ``'8'``, ``'-0.5'``, ``'0'``."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST({_cast_to_max_precision(value)} AS STRING)))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide to six decimal places, rounding half away from zero; 0 for a zero denominator."""
    return (
        f"CASE WHEN {numerator} IS NULL THEN NULL WHEN {denominator} = 0 THEN 0 "
        f"ELSE {_cast_to_max_precision(numerator)} / {_cast_to_max_precision(denominator)} END"
    )


def _cast_to_max_precision(value: str) -> str:
    return f"CAST({value} AS DECIMAL(38, {DECIMAL_SCALE}))"


def _full_match(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A *{pattern} *\z")
    return f"({text} RLIKE {anchored_pattern})"
