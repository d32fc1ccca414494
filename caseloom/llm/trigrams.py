"""A trigram inverted index, and Boolean trigram queries that prefilter documents for a regular expression.

Texts and patterns are both lowercased. This can only add candidates, so one index serves every rule.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import DataFrame

from caseloom.functions.literals import literal
from caseloom.llm.expressions import let

_MAX_SPELLINGS = 16
_MAX_CLASS_SIZE = 6


@dataclass(frozen=True)
class Query:
    """Trigrams and subqueries combined with ``AND`` or ``OR``. A query with no terms matches every text."""

    operator: str = "AND"
    terms: tuple["Query | str", ...] = ()

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def over_postings(self) -> str:
        """Return a SQL aggregate over a document's postings: ``AND`` intersects posting lists, ``OR`` unions them."""
        terms = (
            (
                f"bool_or(trigram = {literal(t)})"
                if isinstance(t, str)
                else t.over_postings()
            )
            for t in self.terms
        )
        return f"({f' {self.operator} '.join(terms) or 'true'})"


MATCH_ALL = Query()


def build_postings(
    docs: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Build the inverted index as rows of ``trigram`` and ``doc_id``.

    Without a ``vocabulary`` every trigram is indexed, so the result can be stored and reused for future rules.
    """
    if vocabulary is None:
        trigrams_sql = (
            "array_distinct(regexp_extract_all(lower(text), '(?s)(?=(...)).', 1))"
        )
    else:
        vocabulary_sql = f"CAST(array({', '.join(map(literal, sorted(vocabulary)))}) AS ARRAY<STRING>)"
        trigrams_sql = let(
            "folded",
            "lower(text)",
            f"filter({vocabulary_sql}, trigram -> contains(folded, trigram))",
        )
    return docs.selectExpr(
        f"explode_outer({trigrams_sql}) AS trigram", "doc_id"
    ).filter("trigram IS NOT NULL")


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(_analyze_sequence(regex_parser.parse(pattern)))


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the set of strings a subpattern can match if it is small, or else the query the subpattern implies."""
    exact_strings, required = {""}, []
    for node in nodes:
        found = _analyze_node(*node)
        if isinstance(found, set) and len(exact_strings) * len(found) <= _MAX_SPELLINGS:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in found
            }
        elif isinstance(found, set):
            exact_strings, required = found, [*required, exact_strings]
        else:
            exact_strings, required = {""}, [*required, exact_strings, found]
    return (
        _all_of(map(_to_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(opcode, argument) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([argument])
        case syntax.IN if all(
            member_opcode is syntax.LITERAL for member_opcode, _ in argument
        ):
            return _analyze_char_class([code for _, code in argument])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[-1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_to_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, repeated = *argument[:2], _analyze_sequence(
                argument[2]
            )
            if (min_repeats, max_repeats) == (0, 1) and isinstance(repeated, set):
                return repeated | {""}
            return _to_query(repeated) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_char_class(code_points: list[int]) -> set[str] | Query:
    """Expand a small ASCII-only character class. Python and the JVM may lowercase other characters differently."""
    return (
        {chr(code).lower() for code in code_points}
        if len(code_points) <= _MAX_CLASS_SIZE and max(code_points) < 128
        else MATCH_ALL
    )


def _to_query(found: set[str] | Query) -> Query:
    if isinstance(found, Query):
        return found
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(found)
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        "AND", tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else Query("OR", terms)
