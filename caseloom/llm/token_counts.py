"""Per-document token counts, for budgeting a training run."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import to_text_array
from caseloom.llm.corpus import limit_arrow_batch_size
from caseloom.llm.tokenizing import SharedTokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` with no special tokens added. Requires no shuffle.

    Each task splits texts at safe boundaries, encodes them in batches of similar byte size, and returns only counts.

    Null or empty text has 0 tokens, and long texts are not truncated. Rows are counted independently, so duplicates
    are preserved. Other columns pass through, including nulls; an existing ``n_tokens`` is overwritten. Empty input
    produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(tokenizer.encoder().counts(to_text_array(batch)))

    return docs.withColumn("n_tokens", token_count("text"))
