"""Queries that run each corpus operator on a data directory's ``documents`` table.

To keep results compact, large outputs such as token ids are reported as digests that can be
compared across runs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.llm import byte_bpe
from ordergauge.llm.corpus import read_documents
from ordergauge.llm.exact_dedup import DigestIndex, compute_digests
from ordergauge.llm.jaccard_join import cluster_by_similarity
from ordergauge.llm.language_id import fit_languages
from ordergauge.llm.line_dedup import remove_repeated_chunks
from ordergauge.llm.packing import pack_best_fit, tokenize_into_pieces
from ordergauge.llm.secret_scan import BASE_RULES, RULES, find_secrets
from ordergauge.llm.token_counts import count_tokens
from ordergauge.llm.token_shards import write_shards
from ordergauge.llm.tokenizing import TOKEN_ID_DTYPE
from ordergauge.sources.scratch import new_scratch_path

# DuckDB reference query for ``exact_copies``.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""

# DuckDB reference query for ``near_copies``.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
entries AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN entries USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT s.doc_id, s.other
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * s.n >= 90 * (a.n + b.n - s.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.reached)
SELECT doc_id, n AS n_shingles,
       (SELECT min(reached) FROM reach r WHERE r.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and unigram tokens in each document."""
    return count_tokens(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds.

    Spans of base kinds cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule.kind in base_kinds) for rule in RULES]
    return find_secrets(read_documents(spark, data_dir), rules).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates.

    The index is loaded in two batches, older ids first, to simulate incremental daily loads.
    """
    digests = compute_digests(read_documents(spark, data_dir))
    index = DigestIndex(spark)
    median_id = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_older = F.coalesce(F.col("doc_id") <= F.lit(median_id), F.lit(False))
    index.add(digests.where(is_older))
    index.add(digests.where(~is_older))
    return index.decisions(digests)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_languages(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards, and read each back through the index."""
    docs = read_documents(spark, data_dir)
    stored = write_shards(docs, new_scratch_path(spark, "tokens")).fetch(docs)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a 90% Jaccard similarity threshold on three-word shingles."""
    return cluster_by_similarity(read_documents(spark, data_dir), ngram=3, percent=90)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    encoded = byte_bpe.encode(read_documents(spark, data_dir)).withColumns(
        {
            "n_tokens": (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
            "ids_sha256": F.sha2("ids", 256),
        }
    )
    decoded = byte_bpe.decode(encoded)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    return remove_repeated_chunks(read_documents(spark, data_dir))
