"""Build an inverted trigram index and translate regular expressions into index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is
case-insensitive. Queries may return false positives, but never false negatives.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergauge.llm.corpus import text_or_empty

_MAX_EXPANSIONS = 16
# Syntax that Python's parser accepts but Spark's Java engine interprets differently: nested and
# intersected character classes, the \v and \0 escapes, and the Unicode case and verbose flags.
_UNSUPPORTED_SYNTAX = re.compile(r"\[\^?]?(\\.|[^]\\])*(\[|&&)|\\[v0]|\(\?[a-z]*[ux]")
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A predicate on a document's trigrams: the AND of ``terms`` if ``needs_all``, else the OR."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a boolean column that evaluates this query against an array of trigrams."""
        conditions = (
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = Query(True, ())


def extract_required_trigrams(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if none is derivable."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) rows for the byte trigrams of each lowercased text.

    Pass ``trigrams`` to index only those needed by known queries. An index persisted for
    arbitrary future queries must include all trigrams.
    """
    # Cast to binary because byte slicing is constant time and character slicing is not.
    doc_bytes = docs.select(
        "doc_id", F.lower(text_or_empty()).cast("binary").alias("data")
    )
    positions = F.sequence(F.lit(1), F.greatest(F.length("data") - 2, F.lit(1)))
    exploded_df = doc_bytes.select(
        "doc_id", "data", F.explode(positions).alias("start")
    )
    trigram = F.substring("data", F.col("start"), F.lit(3)).cast("string")
    postings = exploded_df.select(trigram.alias("trigram"), "doc_id")
    should_index = (
        F.octet_length("trigram") == 3
        if trigrams is None
        else F.col("trigram").isin(sorted(trigrams))
    )
    return postings.where(should_index).distinct()


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _contains_one_of(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(literals)
    )


def _build_sequence_query(sequence: Iterable[tuple]) -> Query:
    """Build a query by expanding runs of regex nodes into literals and recursing into the rest."""
    terms, literals = [], {""}
    for opcode, value in sequence:
        expansions = _expand_element(opcode, value)
        if extended_literals := _cross_concat(literals, expansions):
            literals = extended_literals
            continue
        terms.append(_contains_one_of(literals))
        literals = expansions or {""}
        if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and value[0] > 0):
            terms.append(_build_sequence_query(value[-1]))
        elif opcode is syntax.BRANCH:
            terms.append(_any_of(map(_build_sequence_query, value[1])))
    return _all_of([*terms, _contains_one_of(literals)])


def _expand_element(opcode: object, value: object) -> set[str] | None:
    """Return all strings a regex node matches, lowercased, or None unless a small ASCII set."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.SUBPATTERN:
        branches = [value[-1]]
    elif opcode is syntax.BRANCH:
        branches = value[1]
    elif opcode is syntax.IN:
        branches = [[member] for member in value]
    elif opcode in _REPEATS and value[1] <= 3:
        branches = [list(value[2]) * count for count in range(value[0], value[1] + 1)]
    else:
        return None
    expansions = [
        reduce(_cross_concat, (_expand_element(*node) for node in branch), {""})
        for branch in branches
    ]
    return None if None in expansions else _cross_concat({""}, set().union(*expansions))


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
