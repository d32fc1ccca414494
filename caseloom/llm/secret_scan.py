"""Find and redact credentials, using a trigram index to decide which rule to run on which text.

Built-in SQL functions only.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.llm.corpus import get_unused_column_name
from caseloom.llm.expressions import let, prefix_scan
from caseloom.llm.trigrams import MATCH_ALL, build_postings, build_trigram_query
from caseloom.runtime.broadcast import broadcast_if_small
from caseloom.runtime.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """The leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The span of a secret is its whole match. The pattern must mean the same to Python and to Java.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A key may be cut off before its footer. Its body is runs of base64 longer than any word, and then one shorter line.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:\s*+[A-Za-z0-9+/=]{24,}+)++(?:\r?\n[A-Za-z0-9+/=]++(?![^\r\n]))?)?"
    r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]*KEY-----)?"
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", _PRIVATE_KEY_PATTERN),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    column: str = "secrets",
) -> DataFrame:
    """Add ``column``: the secrets in ``text``, ordered by start and then as the rules are listed.

    Each has ``kind``, ``start`` and ``end`` (exclusive) in code points, and ``byte_start`` and ``byte_end``. A rule
    runs only on the documents whose postings satisfy its trigram query, or on all if it has no mandatory trigram.
    ``index`` may be stored ``postings`` of these documents; by default those that the rules need are built.

    A null or empty text has no secrets, and a long one is searched whole. Repeated rows are each returned. A row
    without an id cannot be looked up, so every rule runs on it. Other columns pass through, except one that is
    named ``column``. An empty table gives an empty result.
    """
    if not 0 < len(rules) < 64:
        raise ValueError("one scan takes from 1 to 63 rules")
    queries = {
        1 << rank: build_trigram_query(rule.pattern) for rank, rule in enumerate(rules)
    }
    indexed = {bit: query for bit, query in queries.items() if query != MATCH_ALL}
    vocabulary = set().union(*(query.trigrams for query in indexed.values()))
    index = (
        build_postings(docs, vocabulary)
        if index is None
        else index.filter(F.col("trigram").isin(vocabulary))
    )

    due = get_unused_column_name(docs, "due_rules")
    bits = " | ".join(
        [
            "0L",
            *(
                f"IF({query.over_postings()}, {bit}L, 0L)"
                for bit, query in indexed.items()
            ),
        ]
    )
    candidates = materialize(
        index.groupBy("doc_id").agg(F.expr(bits).alias(due)).filter(f"{due} != 0")
    )
    spans = (
        _match_spans_expr(
            rule,
            rank,
            f"(doc_id IS NULL OR {due} & {bit}L != 0)" if bit in indexed else "true",
        )
        for rank, (rule, bit) in enumerate(zip(rules, queries))
    )
    joined = docs.join(broadcast_if_small(candidates), "doc_id", "left").fillna(
        {due: 0}
    )
    return joined.withColumn(
        column, F.expr(f"sort_array(concat({', '.join(spans)}))")
    ).drop(due)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """``docs`` with each run of overlapping secrets in ``text`` replaced by ``marker``. A null text stays null."""
    found = get_unused_column_name(docs, "secrets")
    reach = f"array_prepend({prefix_scan(f'{found}.byte_end', 'greatest({}, {})')}, 0)"
    before = "string(substring(bytes, reach[i] + 1, secret.byte_start - reach[i]))"
    parts = f"transform({found}, (secret, i) -> IF(secret.byte_start < reach[i], '', {before} || {literal(marker)}))"
    rejoined = f"array_join({parts}, '') || string(substring(bytes, element_at(reach, -1) + 1))"
    redacted = f"IF(size({found}) = 0, text, {let('bytes', 'binary(text)', let('reach', reach, rejoined))})"
    return (
        find_secrets(docs, rules, column=found)
        .withColumn("text", F.expr(redacted))
        .drop(found)
    )


def _match_spans_expr(rule: SecretRule, rank: int, is_candidate: str) -> str:
    """SQL has no list of match positions, so they are summed up from the matches and the gaps between them."""
    pattern = literal(rule.pattern)
    span = (
        f"named_struct('start', ends[i] - length(hit), 'rank', {rank}, 'kind', {literal(rule.kind)}, 'end', ends[i],"
        " 'byte_start', byte_ends[i] - octet_length(hit), 'byte_end', byte_ends[i])"
    )
    spans = f"filter(transform(hits, (hit, i) -> {span}), (span, i) -> length(checked[i]) >= {rule.min_length})"
    bindings = {
        "hits": f"regexp_extract_all(text, {pattern}, 0)",
        "checked": (
            f"regexp_extract_all(text, {pattern}, {rule.group})"
            if rule.group
            else "hits"
        ),
        "strides": f"zip_with(split(text, {pattern}), hits, (gap, hit) -> gap || hit)",
        "ends": prefix_scan("transform(strides, stride -> length(stride))", "{} + {}"),
        "byte_ends": prefix_scan(
            "transform(strides, stride -> octet_length(stride))", "{} + {}"
        ),
    }
    for name, value in reversed(bindings.items()):
        spans = let(name, value, spans)
    return f"IF({is_candidate} AND text RLIKE {pattern}, {spans}, array())"
