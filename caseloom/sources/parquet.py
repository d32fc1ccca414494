"""Read and write Parquet tables. Reads always use an explicit schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from caseloom.functions.literals import Scalar, literal
from caseloom.schema import EVENT, Table

_TYPE_WIDENINGS = {("tinyint", "bigint"), ("smallint", "bigint"), ("int", "bigint")}


class SchemaError(ValueError):
    """A declared column is missing from a stored table or has an incompatible type."""


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def file_name(table: Table) -> str:
    """Return the table's file or directory name within an export."""
    return f"{table.name}.parquet"


def verify_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Validate a Parquet footer against the declared schema. Spark would otherwise read a missing column as null."""
    actual_types = {
        name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes
    }
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype
        and (actual_types.get(name), dtype) not in _TYPE_WIDENINGS
    ]
    if errors:
        raise SchemaError(f"table {table.name} at {path}: {'; '.join(errors)}")


def compact_writer(df: DataFrame, ids: Sequence[str] = (EVENT,)) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard unless the session configures a codec.

    Dictionary encoding is disabled for ``ids`` and timestamps: reading any page loads the whole dictionary, and
    dictionaries for these columns would make up most of the file.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    no_dict_cols = [
        name for name, dtype in df.dtypes if name in ids or dtype == "timestamp_ntz"
    ]
    return df.write.options(
        compression=codec,
        **{f"parquet.enable.dictionary#{name}": False for name in no_dict_cols},
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Fails if the directory exists."""
    compact_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame, path: str, details: Sequence[str] = ()
) -> ValidationResult:
    """Write ``df`` in a single pass, quarantining rows with a non-null ``problem``.

    The output is a new directory with the partitions ``status=accepted`` and ``status=quarantined``.
    ``details`` lists additional diagnostic columns that apply only to quarantined rows.
    """
    labelled_df = df.selectExpr(
        "*", "IF(problem IS NULL, 'accepted', 'quarantined') AS status"
    )
    labelled_df.write.partitionBy("status").parquet(path)
    stored_df = df.sparkSession.read.schema(labelled_df.schema).parquet(path)
    return ValidationResult(
        stored_df.filter("status = 'accepted'").drop("status", "problem", *details),
        stored_df.filter("status = 'quarantined'").drop("status"),
    )


def create_single_row_df(
    spark: SparkSession, table: Table, **values: Scalar
) -> DataFrame:
    """Create a one-row DataFrame with the schema of ``table``. Unspecified columns are null."""
    columns = (
        f"CAST({literal(values.get(name))} AS {dtype}) AS {name}"
        for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)}")


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    return create_single_row_df(spark, table).filter("false")
