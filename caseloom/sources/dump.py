r"""Lossless CSV export and import of tables.

A dump has a header, doubles embedded quotes, and distinguishes null (an empty field) from the empty string (``""``).
Backslashes, line breaks and NUL in strings are escaped as ``\\``, ``\n``, ``\r`` and ``\0``. Every record is
then one line, so large files are splittable and a malformed record cannot corrupt the next.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.literals import literal
from caseloom.schema import VALUES, Table
from caseloom.sources.parquet import ValidationResult, write_with_quarantine

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_BACKSLASH = literal("\\")
_ESCAPED_BACKSLASH = literal("\\\\")


def write_dump(df: DataFrame, path: str, table: Table = VALUES) -> None:
    """Write the columns of ``df`` declared in ``table`` to a new directory of CSV files."""
    columns = (
        f"{_escape(name)} AS {name}" if dtype == "string" else name
        for name, dtype in table.columns.items()
    )
    writer = df.selectExpr(*columns).write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, nullValue="", emptyValue='""')


def import_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    table: Table = VALUES,
    multiline: bool = False,
) -> ValidationResult:
    """Load a dump into a typed table, dropping duplicate rows.

    Records that do not match the table's schema, or have a null key column, are quarantined. ``multiline``
    reads plain RFC 4180 files instead, whose strings contain literal line breaks and no backslash escapes.
    Those files are not splittable, so a large dump should then consist of many files.
    """
    # Spark substitutes nullValue for empty fields before comparing against it. A sentinel that no real string
    # can equal therefore prevents a quoted empty string from being read as null.
    reader = spark.read.schema(f"{table.ddl}, record string").options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(
        dump_path,
        multiLine=multiline,
        columnNameOfCorruptRecord="record",
        enforceSchema=False,
    )
    columns = (
        f"{_unescape(name)} AS {name}" if dtype == "string" and not multiline else name
        for name, dtype in table.columns.items()
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in table.key) or "false"
    error_sql = f"CASE WHEN record IS NOT NULL THEN 'malformed' WHEN {has_null_key} THEN 'missing_key' END AS problem"
    return write_with_quarantine(
        df.distinct().selectExpr(*columns, "record", error_sql),
        output_path,
        details=["record"],
    )


def _escape(column: str) -> str:
    escaped = f"replace({column}, {_BACKSLASH}, {_ESCAPED_BACKSLASH})"
    for character, escape in _ESCAPES.items():
        escaped = f"replace({escaped}, {literal(character)}, {literal(escape)})"
    return escaped


def _unescape(column: str) -> str:
    """Return SQL that unescapes ``column``, splitting on escaped backslashes first so that the rest start escapes."""
    unescaped = "piece"
    for character, escape in _ESCAPES.items():
        unescaped = f"replace({unescaped}, {literal(escape)}, {literal(character)})"
    split_pattern = literal(r"\\\\")
    joined = f"array_join(transform(split({column}, {split_pattern}), piece -> {unescaped}), {_BACKSLASH})"
    return f"IF(contains({column}, {_BACKSLASH}), {joined}, {column})"
