"""Near-duplicate detection using the Jaccard similarity of word shingles.

1. Compute a HyperMinHash sketch per document. Deduplicate identical shingle sets, keeping the first document.
2. Generate candidates with LSH banding over the sketch registers.
3. Discard candidates whose collision-corrected similarity estimate is clearly below the threshold.
4. Fetch texts for the remaining candidates only, and verify pairs that pass the estimate on their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from caseloom.llm import hyperminhash
from caseloom.llm.arrays import (
    sizes_to_offsets,
    slice_by_bytes,
    get_byte_buffers,
    changes,
    to_list_array,
    concat_ranges,
    row_sums,
    to_text_array,
)
from caseloom.llm.copies import find_exact_duplicates
from caseloom.llm.corpus import select_id_and_text, limit_arrow_batch_size
from caseloom.llm.joins import skew_aware_join, store
from caseloom.llm.linking import (
    Comparator,
    JaccardComparator,
    cluster_groups,
    prefilter_groups,
    find_candidate_buckets,
)
from caseloom.llm.words import ASCII_LOWER_CASE, Words, hash_ngrams
from caseloom.runtime.scratch import new_scratch_path
from caseloom.sources.parquet import write_table

_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingles of ``shingle_words`` words have a Jaccard similarity of at least ``percent``.

    There are no false positives. ``miss_chance`` bounds the false negative rate for pairs exactly at the threshold; it
    is far lower for more similar pairs. Each task compares at most about twice ``block_bytes`` of a group's text.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-5
    block_bytes: int = 4 << 20


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size forms one shingle.
    Null texts and texts without words have no shingles and never match. Long texts are not truncated.
    Rows that share an id count as one document but are all returned. Rows with a null id never match and are kept
    with a null component. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    stage_miss_rate = similarity.miss_chance / 2
    sketches = write_table(
        texts.mapInArrow(
            partial(_compute_sketches, similarity.shingle_words),
            "doc_id long, n_shingles long, fingerprint binary, registers binary",
        ),
        new_scratch_path(docs.sparkSession),
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = find_exact_duplicates(
        valid_sketches.select("doc_id", "fingerprint")
    )
    unique_sketches = valid_sketches.join(
        exact_duplicates.lookup, "doc_id", "left_anti"
    )

    sketch_comparator = partial(
        _build_sketch_comparator,
        hyperminhash.lowest_estimate(similarity.percent / 100, stage_miss_rate),
    )
    candidates = prefilter_groups(
        find_candidate_buckets(
            _explode_lsh_bands(
                unique_sketches,
                *hyperminhash.choose_lsh_bands(
                    similarity.percent / 100, stage_miss_rate
                ),
            )
        ),
        valid_sketches.drop("fingerprint"),
        sketch_comparator,
        similarity.block_bytes,
    )
    components = cluster_groups(
        candidates.rows.selectExpr(
            "component_id AS group", "explode(array(doc_id, component_id)) AS doc_id"
        ).distinct(),
        texts,
        _build_verifier(similarity, sketch_comparator),
        similarity.block_bytes,
    )

    originals = components._replace(
        rows=components.rows.withColumnRenamed("doc_id", "original")
    )
    labelled_duplicates = skew_aware_join(
        exact_duplicates.rows, originals, "original", "left"
    )
    labels = components.rows.union(
        labelled_duplicates.selectExpr("doc_id", "coalesce(component_id, original)")
    )
    labels = labels.groupBy("doc_id").agg(F.min("component_id").alias("smallest"))
    return sketches.join(labels, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "smallest IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicate_ids = store(
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids.lookup, "doc_id", "left_anti")


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _sketch_batch(shingle_words, batch["doc_id"], to_text_array(batch["text"]))
        for batch in batches
    )


def _sketch_batch(
    shingle_words: int, doc_ids: pa.Array, texts: pa.LargeStringArray
) -> pa.RecordBatch:
    rows = [
        (
            len(hashes),
            xxh3_128_digest(hashes.tobytes()),
            hyperminhash.sketch(hashes).tobytes() if len(hashes) else b"",
        )
        for hashes in _hash_shingles(texts, shingle_words)
    ]
    return pa.record_batch(
        [doc_ids, *map(pa.array, zip(*rows))],
        ["doc_id", "n_shingles", "fingerprint", "registers"],
    )


def _hash_shingles(
    texts: pa.LargeStringArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for rows in slice_by_bytes(texts, _BATCH_BYTES):
        words = Words.split(texts[rows], ASCII_LOWER_CASE)
        hashes = words.hashes()
        offsets = words.text_bounds.tolist()
        ngrams = hash_ngrams(hashes, shingle_words)
        for start, end in zip(offsets, offsets[1:]):
            if end - start < shingle_words:
                yield hash_ngrams(hashes[start:end], max(end - start, 1))
            else:
                shingles = np.sort(ngrams[start : end - shingle_words + 1])
                yield shingles[changes(shingles)]


def _explode_lsh_bands(
    sketches: DataFrame, registers_per_band: int, num_bands: int
) -> DataFrame:
    band_bytes = registers_per_band * hyperminhash.REGISTER_DTYPE.itemsize
    return sketches.selectExpr(
        "doc_id", "registers", f"explode(sequence(0, {num_bands - 1})) AS band"
    ).selectExpr(
        "doc_id",
        f"xxhash64(band, substring(registers, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
    )


def _build_verifier(
    similarity: SimilarityConfig, sketch_comparator: Comparator
) -> JaccardComparator:
    @F.arrow_udf("array<long>")
    def extract_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = list(
            _hash_shingles(to_text_array(column), similarity.shingle_words)
        )
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets(np.array([len(hashes) for hashes in shingle_sets])),
        )

    def build_comparator(tile: pa.Table):
        """Build a tile's comparator. Sketches are recomputed, as joining the stored ones would shuffle the texts."""
        sketches = _sketch_batch(
            similarity.shingle_words,
            tile["doc_id"].combine_chunks(),
            to_text_array(tile["text"]),
        )
        is_likely_match = sketch_comparator(pa.table(sketches))
        get_exact_comparator = cache(partial(_build_exact_comparator, similarity, tile))

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            match_mask = is_likely_match(row, candidates)
            if match_mask.any():
                match_mask[match_mask] = get_exact_comparator()(
                    row, candidates[match_mask]
                )
            return match_mask

        return is_similar

    return JaccardComparator(
        build_comparator, extract_shingles("text"), similarity.percent / 100
    )


def _build_sketch_comparator(lowest: float, tile: pa.Table):
    data, _ = get_byte_buffers(
        tile["registers"].cast(pa.large_binary()).combine_chunks()
    )
    registers = data.view(hyperminhash.REGISTER_DTYPE).reshape(len(tile), -1)
    sizes = tile["n_shingles"].to_numpy()

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        return (
            hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            >= lowest
        )

    return is_similar


def _build_exact_comparator(similarity: SimilarityConfig, tile: pa.Table):
    """Build an exact Jaccard comparator. Shingle text is dictionary-encoded to rule out hash collisions."""
    words = Words.split(to_text_array(tile["text"]), ASCII_LOWER_CASE)
    lengths = np.diff(words.text_bounds)
    widths = np.clip(lengths, 1, similarity.shingle_words)
    counts = lengths - widths + 1
    starts = concat_ranges(words.text_bounds[:-1], counts)
    rows = np.repeat(np.arange(len(tile)), counts)
    encoded = words.excerpts(starts, starts + widths[rows]).dictionary_encode()
    packed_pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
    rows, shingles = np.divmod(packed_pairs[changes(packed_pairs)], 1 << 32)
    sizes = np.bincount(rows, minlength=len(tile))
    doc_freqs = np.bincount(shingles)

    # Drop shingles that occur in only one document, since they cannot be in any intersection.
    rows, shingles = rows[doc_freqs[shingles] > 1], shingles[doc_freqs[shingles] > 1]
    shared_counts = np.bincount(rows, minlength=len(tile))
    offsets = sizes_to_offsets(shared_counts)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
            return (overlap > 0) & (
                100 * overlap
                >= similarity.percent * (sizes[row] + sizes[other_rows] - overlap)
            )

        match_mask = meets_threshold(
            np.minimum(shared_counts[row], shared_counts[candidates]), candidates
        )
        remaining = candidates[match_mask]
        in_probe_row = np.zeros(len(doc_freqs), bool)
        in_probe_row[shingles[offsets[row] : offsets[row + 1]]] = True
        hits = in_probe_row[
            shingles[concat_ranges(offsets[remaining], shared_counts[remaining])]
        ]
        match_mask[match_mask] = meets_threshold(
            row_sums(hits, sizes_to_offsets(shared_counts[remaining])), remaining
        )
        return match_mask

    return is_similar
