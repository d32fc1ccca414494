"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "n_tokens length ids sequence_id offset packing_group words host kept component_id content group fingerprint "
    "shard row_key receiver leaks secrets due_rules trigram hits bytes reach lang_pred score rejected document draw "
    "row_digest form output n_units prefix_chars n_lines n_dropped bitmap keep position vector entry whitened listed"
).split()


def generate_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñß"
) -> str:
    """Generate random words, so that texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[Row]:
    """Return rows covering nulls, empty and very long texts, unusual characters, duplicate texts and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "12345 678 !?"),
        (904, generate_random_text(904, 60_000)),
        (905, "x" * 20_000),
        (
            906,
            "Ünï\xa0 cödé 　 日本語 \n😀 é ΟΔΟΣ. İ \x00 \x1f it's <|endoftext|>  <|startoftext|>a,b.\r\n",
        ),
        (907, generate_random_text(907, 70)),
        (908, generate_random_text(907, 70)),
        (909, generate_random_text(909, 70)),
        (909, generate_random_text(909, 70)),
        (None, generate_random_text(907, 70)),
        (None, None),
        (-5, "\n leading and trailing \n"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Row], **columns: Sequence[str | None]
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with optional extra string ``columns``."""
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
