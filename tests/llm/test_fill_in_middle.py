"""Test fill-in-the-middle (FIM) output against a string-slicing reference and check that it round-trips."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseloom.llm.fill_in_middle import (
    BlockFenwickTree,
    FimConfig,
    apply_fim,
    restore_text,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
# Long runs produce blocks in which no unit starts; runs of about 128 bytes put starts on either side of a block boundary.
REPEATED_TEXTS = st.builds(
    str.__mul__,
    st.text("a é語🙂\n", max_size=3),
    st.sampled_from([1, 1, 2, 127, 128, 500]),
)


def get_byte_offsets(segments: list[str]) -> np.ndarray:
    return np.cumsum([0, *(len(segment.encode()) for segment in segments)])


def compute_expected_infilling(
    doc_id: int | None, text: str, config: FimConfig
) -> tuple:
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode())
    hash_values = [
        int(digest.hexdigest()[start : start + 8], 16) for start in (0, 8, 16, 24)
    ]
    if (
        doc_id is None
        or not text
        or any(m in text for m in config.markers)
        or hash_values[2] % 100 >= config.percent
    ):
        return "plain", len(units), None, None, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix, suffix, middle = map(
        "".join,
        [units[:middle_start], units[middle_end:], units[middle_start:middle_end]],
    )
    marked_prefix, marked_suffix, marked_middle = map(
        str.__add__, config.markers, [prefix, suffix, middle]
    )
    if hash_values[3] % 100 < config.suffix_first_percent:
        return (
            "spm",
            len(units),
            len(prefix),
            len(middle),
            marked_suffix + marked_prefix + marked_middle,
        )
    return (
        "psm",
        len(units),
        len(prefix),
        len(middle),
        marked_prefix + marked_suffix + marked_middle,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(REPEATED_TEXTS, max_size=8).map("".join), max_size=5),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_fenwick_tree_queries_match_prefix_sums(texts, unit):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    start_mask = np.zeros((2, len(data) + 1), bool)
    for row, pattern in enumerate([UNIT_PATTERNS[unit], UNIT_PATTERNS["code_point"]]):
        start_mask[
            row,
            get_byte_offsets(
                [segment for text in texts for segment in re.findall(pattern, text)]
            ),
        ] = True
    tree = BlockFenwickTree(data, get_byte_offsets(texts), unit)
    prefix_sums = start_mask.cumsum(1) - start_mask
    unit_offsets = np.flatnonzero(start_mask[0])
    assert np.array_equal(tree.before(np.arange(len(data) + 1)), prefix_sums)
    assert np.array_equal(
        tree.locate(np.arange(len(unit_offsets))),
        [unit_offsets, prefix_sums[1, unit_offsets]],
    )


def test_fenwick_tree_peak_memory_is_close_to_input_size():
    data = np.frombuffer("ab é ".encode() * 1_000_000, np.uint8)
    tracemalloc.start()
    try:
        offsets = BlockFenwickTree(data, np.array([0, len(data)]), "word").locate(
            np.array([1_999_999])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        offsets, [[5_999_997], [4_999_998]]
    ) and peak_bytes < 1.5 * len(data)


@pytest.mark.parametrize(
    "infilling",
    [
        FimConfig(),
        FimConfig(100, 50, "word", ("⟦pre⟧", "⟦suf⟧", "⟦mid⟧"), seed=7),
        FimConfig(unit="line"),
    ],
    ids=lambda config: config.unit,
)
def test_all_formats_match_reference_and_round_trip(spark, infilling):
    edge_case_texts = [
        "é",
        "😀😀",
        "<P",
        "S><",
        "a<M>b",
        "<<S",
        "\n",
        " a",
        "日本 語\n\n🙂 x\n" * 40,
        "⟦suf⟧",
    ]
    rows = [
        *enumerate(edge_case_texts * 30),
        *make_edge_case_rows(),
        *((n, generate_random_text(n, 40_000)) for n in range(1000, 1006)),
    ]
    result_df = apply_fim(
        with_conflicting_columns(documents(spark, rows).coalesce(1)), infilling
    ).filter("words = 'own'")
    columns = ["doc_id", "form", "n_units", "prefix_chars", "middle_chars", "output"]
    expected = [
        (doc_id, *compute_expected_infilling(doc_id, text or "", infilling), text or "")
        for doc_id, text in rows
    ]
    assert {row[1] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )
    assert_same_rows(
        result_df.select(
            *columns, restore_text(F.col("output"), F.col("form"), infilling)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("|p|", "|s|", "|m|"), ("", "<S>", "<M>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(markers=markers)


def test_empty_table_and_all_null_text(spark):
    assert apply_fim(documents(spark, [])).collect() == []
    assert_same_rows(
        apply_fim(documents(spark, [(1, None)])),
        [(1, None, "plain", 0, None, None, "")],
    )
