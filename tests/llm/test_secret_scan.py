"""Test that the indexed secret scan matches a brute-force scan of every text with every rule."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm import queries
from caseloom.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from caseloom.llm.trigrams import MATCH_ALL, Query, build_postings, build_trigram_query
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

# All credentials in this file are fake test data.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "Secret",
        "token",
        "api_key",
        "APIKEY",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "hunter22",
    ],
    *[
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        "é",
        "😀",
        "İ",
        "\n",
        "ghp_" + "Z" * 36,
        "ftp://user:pw@host",
    ],
]
BASIC_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def compute_expected_scan(doc_id: int | None, text: str | None) -> tuple:
    patterns = BASIC_PATTERNS + [(rule.kind, rule.pattern, 0, 1) for rule in RULES[3:]]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(
        ",".join(span for _, rule_index, span in spans if rule_index < 3).encode()
    ).hexdigest()
    counts = [
        sum(rule_index == basic_index for _, rule_index, _ in spans)
        for basic_index in range(3)
    ]
    return doc_id, *counts, digest, ",".join(span for _, _, span in spans)


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "AND" else any)(
        matches_query(text, term) for term in query.terms
    )


def test_sample_corpus(spark, sample_export, sample_rows):
    assert_same_rows(
        queries.secret_scan(spark, sample_export),
        [compute_expected_scan(*row) for row in sample_rows],
    )


def test_random_secret_fragments_and_edge_case_rows(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=40))) for doc_id in range(300)]
    rows += [
        *make_edge_case_rows(),
        (None, ACCESS),
        (300, "token: token: abcdefgh"),
        *[(301, f"é {HEX} " * 3000)] * 2,
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.secret_scan(spark, str(tmp_path)),
        [compute_expected_scan(*row) for row in rows],
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        "a(bc|d)?ef+g",
        "(abc|x)yz",
        "(abc)*def|gh[ij]k",
    ],
)
@settings(max_examples=30, deadline=None)
@given(st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
        build_trigram_query(pattern),
    )


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    assert not matches_query("api secre", build_trigram_query(RULES[0].pattern))
    assert (
        build_trigram_query("[0-9a-f]{24,}")
        == build_trigram_query("abc|d")
        == MATCH_ALL
    )


def test_index_selects_candidates_for_regex_verification(spark):
    docs = documents(spark, [(1, f"{ACCESS} {HEX}"), (2, f"{ACCESS} {HEX}")])
    actual = find_secrets(docs, index=build_postings(docs.filter("doc_id = 1")))
    assert_same_rows(
        actual.selectExpr("doc_id", "array_join(secrets.kind, ' ')"),
        [(1, "access hex"), (2, "hex")],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [(1, f'😀 token = "{HEX}" é {ACCESS}'), (2, f"{HEX}.\n")]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    expected = [
        (1, '😀 [REDACTED]" é [REDACTED]'),
        (2, "[REDACTED].\n"),
        *make_edge_case_rows(),
    ]
    assert_same_rows(
        redact_secrets(docs), with_conflicting_columns(documents(spark, expected))
    )


def test_rules_without_trigrams(spark):
    actual = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert_same_rows(actual.selectExpr("secrets[0].start", "secrets[0].end"), [(4, 8)])


def test_plan_has_no_python_udfs(spark, sample_export, capsys):
    queries.secret_scan(spark, sample_export).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_empty_table(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_private_key_redaction_stops_at_end_of_base64_block(spark):
    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    line = "MadeUp+/" * 8
    words = " ".join(["plain words without any punctuation"] * 100)
    expected = {
        f"{header}\n{words}": f"[REDACTED]\n{words}",
        f"{header}\nOne\nword\nlines": "[REDACTED]\nOne\nword\nlines",
        f"{header}\n{line}\n{line}\n{words}": f"[REDACTED]\n{words}",
        f"{header}\r\n{line}\r\n{line[:9]}\r\nThanks\nall": "[REDACTED]\r\nThanks\nall",
        f"a {header} {line} {line} AB== {footer} b": "a [REDACTED] b",
        "\n".join(
            [header, *[line] * 20_000, "AB==", footer, "after"]
        ): "[REDACTED]\nafter",
    }
    redacted = redact_secrets(documents(spark, list(enumerate(expected))))
    assert_same_rows(redacted, list(enumerate(expected.values())))
