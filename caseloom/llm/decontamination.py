"""Detect benchmark contamination in a corpus, including lightly edited copies of benchmark items.

Matching ignores case and punctuation and uses word-level edit distance. In scripts without spaces, each character is
treated as a word.

1. Embed item windows with random walks and build a distributed index keyed on samples of the embeddings.
2. Compute the same keys for every item-sized window in a single pass over the corpus. A Bloom filter skips passages
   that share too few words with any item and drops most keys that are not in the index.
3. Join the keys to the index and verify each candidate (passage, item) pair with the exact edit distance.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    get_byte_buffers,
    to_list_array,
    concat_ranges,
    get_row_indices,
    to_text_array,
)
from caseloom.llm.corpus import limit_arrow_batch_size, get_unused_column_name
from caseloom.llm.edit_embedding import closest_passage
from caseloom.llm.item_search import (
    LengthClass,
    MatchConfig,
    Sieve,
    get_length_class_ids,
    length_class,
)
from caseloom.llm.joins import MaterializedFrame, skew_aware_join, store
from caseloom.llm.words import Words, hash_ngrams, make_translation_table
from caseloom.runtime.scratch import materialize

_PUNCTUATION_TO_SPACE = make_translation_table(string.punctuation)
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Lao",
    "Myanmar",
    "Thai",
    "Tibetan",
)
_UNSPACED_SCRIPT_PATTERN = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + "]"
)
_PASSAGE_KEY = ["row_digest", "length_class", "offset"]
_BATCH_BYTES = 1 << 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    column: str = "leaks",
) -> DataFrame:
    """Add ``column``, an array of the ``items`` found in ``text`` (``item_id``, ``edits``, ``end_word``, ``item_words``).

    Every item with at least one word is searched for. Very short items also occur in clean text, so filter on
    ``item_words`` if the benchmark contains any. Ties in edit distance resolve to the first passage.

    Null or empty texts have no matches, and long texts are not truncated. Rows are searched independently, so duplicate
    rows are preserved. Items are deduplicated, and those that are null or have no words never match. Other columns pass
    through, including nulls, but an existing column named ``column`` is replaced. An empty corpus returns an empty
    result, and an empty benchmark produces no matches.
    """
    limit_arrow_batch_size(docs.sparkSession)
    items = items.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    items = materialize(
        items.mapInArrow(
            _tokenize_items,
            "item_id long, length_class long, item_words long, item binary",
        )
    )
    word_counts = dict(items.groupBy("length_class").sum("item_words").collect())
    classes = [length_class(class_id, matching) for class_id in sorted(word_counts)]
    items = MaterializedFrame(
        items.withColumn("item_key", F.xxhash64("item")), sum(word_counts.values())
    )
    entries = store(
        items.rows.mapInArrow(
            partial(_build_index_entries, classes),
            "hash long, length_class long, item_key long",
        )
    )

    digest = F.unhex(
        F.sha2(F.concat(F.concat_ws("", "doc_id"), F.lit(" "), "text"), 256)
    )
    passages = store(
        docs.select(digest.alias("row_digest"), "text").mapInArrow(
            partial(_find_candidate_passages, classes, Sieve.of(*entries)),
            "row_digest binary, length_class long, offset long, words binary, keys array<long>",
        )
    )
    index = entries._replace(rows=entries.rows.select("hash", "item_key").dropna())
    passage_keys = passages.rows.select(
        *_PASSAGE_KEY, F.explode(F.array_distinct("keys")).alias("hash")
    )
    candidates = (
        skew_aware_join(passage_keys, index, "hash", spread_by="row_digest")
        .drop("hash")
        .distinct()
        .join(passages.rows, _PASSAGE_KEY)
    )
    matches = store(
        _verify_candidates(
            skew_aware_join(
                candidates.drop("length_class"),
                items,
                "item_key",
                spread_by="row_digest",
            ),
            matching,
        )
    )

    temp_col = get_unused_column_name(docs, "listed")
    leaks = F.sort_array(
        F.collect_list(F.struct("item_id", "edits", "end_word", "item_words"))
    ).alias("leaks")
    leaks_by_row = matches._replace(
        rows=matches.rows.groupBy("row_digest")
        .agg(leaks)
        .select(F.struct("*").alias(temp_col))
    )
    joined = docs.join(
        leaks_by_row.lookup, digest == F.col(f"{temp_col}.row_digest"), "left"
    )
    return joined.withColumn(column, F.coalesce(f"{temp_col}.leaks", F.array())).drop(
        temp_col
    )


def _tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, bounds = _hash_words(to_text_array(batch["text"]))
        lengths = np.diff(bounds)
        columns = [
            batch["item_id"],
            get_length_class_ids(lengths),
            lengths,
            to_binary_array(words, bounds).cast(pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["item_id", "length_class", "item_words", "item"]
        ).filter(lengths > 0)


def _build_index_entries(
    classes: list[LengthClass], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the items' LSH keys, plus n-gram hashes with a null ``item_key`` that only the Bloom filter uses."""

    def to_record_batch(
        hashes: np.ndarray, length_cls: LengthClass, item_keys: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            hashes.view(np.int64),
            np.full(len(hashes), length_cls.number),
            item_keys,
        ]
        return pa.record_batch(columns, ["hash", "length_class", "item_key"])

    for batch in batches:
        for length_cls in classes:
            class_items = batch.filter(
                pc.equal(batch["length_class"], length_cls.number)
            )
            if len(class_items):
                lengths = class_items["item_words"].to_numpy()
                words = get_byte_buffers(class_items["item"].cast(pa.large_binary()))[
                    0
                ].view(np.uint64)
                bounds = sizes_to_offsets(lengths)
                item_indices, keys = length_cls.walks.item_keys(
                    words, bounds, length_cls.window
                )
                yield to_record_batch(
                    keys, length_cls, class_items["item_key"].take(item_indices)
                )
                ngrams = np.unique(
                    hash_ngrams(words, length_cls.gram)[
                        concat_ranges(bounds[:-1], lengths - length_cls.gram + 1)
                    ]
                )
                yield to_record_batch(
                    ngrams, length_cls, pa.nulls(len(ngrams), pa.int64())
                )


def _find_candidate_passages(
    classes: list[LengthClass], sieve: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classes_by_ngram_size = {
        length_cls.gram: [other for other in classes if other.gram == length_cls.gram]
        for length_cls in classes
    }
    for batch in batches:
        texts = to_text_array(batch["text"])
        for chunk in slice_by_bytes(texts, _BATCH_BYTES):
            words, bounds = _hash_words(texts[chunk])
            for ngram_size, class_group in classes_by_ngram_size.items():
                hits_by_class = sieve.pass_through(
                    hash_ngrams(words, ngram_size),
                    [length_cls.number for length_cls in class_group],
                )
                for length_cls, hit_positions in zip(class_group, hits_by_class):
                    rows, offsets, sizes = length_cls.passages(hit_positions, bounds)
                    if len(rows):
                        passage_buffers = words[
                            concat_ranges(bounds[rows] + offsets, sizes)
                        ], sizes_to_offsets(sizes)
                        key_columns = [
                            batch["row_digest"][chunk].take(rows),
                            np.full(len(rows), length_cls.number),
                            offsets,
                        ]
                        value_columns = [
                            to_binary_array(*passage_buffers).cast(pa.binary()),
                            _get_candidate_keys(length_cls, sieve, *passage_buffers),
                        ]
                        passages = pa.record_batch(
                            [*key_columns, *value_columns],
                            [*_PASSAGE_KEY, "words", "keys"],
                        )
                        yield passages.filter(
                            pc.greater(passages["keys"].value_lengths(), 0)
                        )


def _get_candidate_keys(
    length_cls: LengthClass, sieve: Sieve, words: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Return each passage's window keys that pass the Bloom filter."""
    passage_indices, candidate_keys = [], []
    for batch_passage_indices, keys in length_cls.walks.window_keys(
        words, bounds, min(length_cls.edits, length_cls.window)
    ):
        flat_keys = keys.T.ravel()
        (hit_positions,) = sieve.pass_through(flat_keys, [length_cls.number])
        passage_indices.append(batch_passage_indices[hit_positions // len(keys)])
        candidate_keys.append(flat_keys[hit_positions].view(np.int64))
    return to_list_array(
        np.concatenate(candidate_keys),
        sizes_to_offsets(
            np.bincount(np.concatenate(passage_indices), minlength=len(bounds) - 1)
        ),
    )


def _verify_candidates(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the closest match within the edit limit for each (row, item) pair."""

    @F.arrow_udf("edits long, end long")
    def closest_passage_udf(items: pa.Array, passages: pa.Array) -> pa.Array:
        words = (
            (np.frombuffer(value.as_buffer(), np.uint64).tolist() for value in values)
            for values in (items, passages)
        )
        return pa.array(
            map(closest_passage, *words),
            pa.struct({"edits": pa.int64(), "end": pa.int64()}),
        )

    return (
        candidates.withColumn("closest", closest_passage_udf("item", "words"))
        .groupBy("row_digest", "item_id", "item_key", "item_words")
        .agg(
            F.expr(
                "min(struct(int(closest.edits) AS edits, offset + closest.end AS end_word)) AS best"
            )
        )
        .filter(f"100L * best.edits <= {matching.max_edit_percent} * item_words")
        .select("row_digest", "item_id", "item_words", "best.*")
    )


def _hash_words(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.utf8_lower(texts)
    data, bounds = get_byte_buffers(texts)
    # UTF-8 lead bytes 0xC3-0xCC cover Latin letters and diacritics, which do not need the regex pass.
    has_non_latin = np.zeros(len(texts), bool)
    has_non_latin[
        get_row_indices(bounds, np.flatnonzero((data == 0xC2) | (data > 0xCC)))
    ] = True
    if has_non_latin.any():
        unpunctuated = pc.replace_substring_regex(
            texts.filter(has_non_latin), r"[^\PP\x00-\x7F]|[^\PZ ]", " "
        )
        texts = pc.replace_with_mask(
            texts,
            has_non_latin,
            pc.replace_substring_regex(unpunctuated, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        )
    words = Words.split(texts, _PUNCTUATION_TO_SPACE)
    return words.hashes(), words.text_bounds
