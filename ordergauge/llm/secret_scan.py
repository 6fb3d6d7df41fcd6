"""Find and redact credentials, using a trigram index to prefilter the documents for each rule."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergauge.llm.corpus import broadcast_if_small, text_or_empty
from ordergauge.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_postings,
    extract_required_trigrams,
)
from ordergauge.sources.scratch import materialize

LengthFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    The secret is capture ``group`` of each leftmost non-overlapping match, provided it has at least
    ``min_length`` characters. ``pattern`` is a Java regular expression that must not produce empty
    matches. The group must end the match; use a lookahead for trailing context. With
    ``whole_match`` the span also covers the matched text before the group, such as the name that a
    secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published key and token formats that can be identified by pattern alone.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@\[\]]+)(?=@)", group=1),
)

_SPANS_SCHEMA = "array<struct<start: long, rule: int, end: long, kind: string>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, with each secret's ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions and the end is exclusive. Spans are ordered by start
    and then by rule, and spans from different rules may overlap. Null and empty texts have no
    spans. Duplicate rows and rows with a null id are scanned normally. ``index`` may be the stored
    output of ``build_postings`` for the same documents; otherwise one is built for these rules.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    fields = ("kind", "start", "end")
    spans = F.transform(
        "spans", lambda s: F.struct(*[s[name].alias(name) for name in fields])
    )
    scanned = _scan_documents(docs.select("doc_id", "text"), rules, index, F.length)
    return scanned.select("row.doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping spans share one mask. Rows without a secret, including null texts, are unchanged.
    In redacted rows, ``n_chars`` is updated to the new length if that column exists.
    """
    # Use byte offsets: bytes can be sliced in constant time, characters cannot.
    scanned = _scan_documents(docs, rules, None, F.octet_length)
    masked = F.when(
        F.size("spans") > 0, _mask_spans(F.col("data"), F.col("spans"), mask)
    )
    df = scanned.withColumn("data", F.col("row.text").cast("binary")).withColumn(
        "masked", masked
    )
    redacted_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = F.when(F.col("masked").isNull(), F.col("row")).otherwise(redacted_row)
    return df.select(F.inline(F.array(row)))


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    length_fn: LengthFunction,
) -> DataFrame:
    """Return each ``row`` with its ``spans``, with offsets in the units of ``length_fn``."""
    queries = {
        rule_id: extract_required_trigrams(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    df = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    if indexed:
        if index is None:
            index = build_postings(
                docs, set().union(*(query.trigrams() for query in indexed.values()))
            )
        candidates = broadcast_if_small(materialize(_find_candidates(index, indexed)))
        df = df.join(
            candidates, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left"
        )

    text = F.col("text")
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    spans_by_rule = []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in indexed else F.lit(True)
        )
        verified = F.when(
            text.rlike(rule.pattern), _match_spans(text, rule, rule_id, length_fn)
        )
        spans_by_rule.append(F.when(is_candidate, verified))
    spans = F.concat(
        empty_spans, *[F.coalesce(column, empty_spans) for column in spans_by_rule]
    )
    return df.select("row", F.sort_array(spans).alias("spans"))


def _find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Evaluate the trigram queries and return each ``doc_id`` with the ``rules`` it may match."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    hits = index.where(F.col("trigram").isin(trigrams))
    doc_trigrams = hits.groupBy("doc_id").agg(F.collect_set("trigram").alias("present"))
    matches = [
        F.when(query.holds(F.col("present")), rule_id)
        for rule_id, query in queries.items()
    ]
    rule_ids = F.array_compact(F.array(*matches))
    return doc_trigrams.select("doc_id", rule_ids.alias("rules")).where(
        F.size("rules") > 0
    )


def _match_spans(
    text: Column, rule: Rule, rule_id: int, length_fn: LengthFunction
) -> Column:
    """Compute a rule's spans from cumulative lengths, since Spark does not return match offsets."""

    def span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return F.when(F.length(secret) >= rule.min_length, length_fn(span_text))

    def to_span(end: Column, size: Column) -> Column:
        return F.when(
            size.isNotNull(),
            F.struct(end - size, F.lit(rule_id), end, F.lit(rule.kind)),
        )

    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    deltas = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: length_fn(gap) + length_fn(match),
    )
    sizes = F.zip_with(
        matches, F.regexp_extract_all(text, pattern, rule.group), span_length
    )
    return F.array_compact(F.zip_with(_prefix_scan(deltas, add), sizes, to_span)).cast(
        _SPANS_SCHEMA
    )


def _mask_spans(data: Column, spans: Column, mask: str) -> Column:
    """Join the text between spans with ``mask``. Overlaps yield null gaps, which are skipped."""

    def extract_gap(prev_end: Column, start: Column) -> Column:
        return F.when(
            start >= prev_end,
            data.substr(prev_end + 1, start - prev_end).cast("string"),
        )

    prev_ends = F.concat(F.array(F.lit(0)), _prefix_scan(spans["end"], F.greatest))
    starts = F.concat(spans["start"], F.array(F.length(data)))
    return F.array_join(F.zip_with(prev_ends, starts, extract_gap), mask)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), stride), acc), 1, F.size(acc)
        )
        combined = F.zip_with(shifted, acc, lambda left, right: combine(left, right))
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    strides = F.transform(
        F.sequence(F.lit(0), F.lit(30)), lambda step: F.pow(2, step).cast("int")
    )
    return F.aggregate(strides, values.cast("array<long>"), scan_step)
