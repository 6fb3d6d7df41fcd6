"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's Parquet output, so a lost executor causes at most one stage
to be recomputed. All stages but the last return the ``documents`` schema. See each stage's
operator for how it handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.llm.corpus import read_documents
from ordergauge.llm.exact_dedup import drop_exact_duplicates
from ordergauge.llm.jaccard_join import drop_near_duplicates
from ordergauge.llm.language_id import fit_languages
from ordergauge.llm.packing import pack_best_fit, tokenize_into_pieces
from ordergauge.llm.secret_scan import redact_secrets
from ordergauge.session import build_session
from ordergauge.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents in unknown languages."""
    return fit_languages(docs).accepted(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, ngram=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text. No document is dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into pieces, checksum their token ids and pack them into 4,096-token sequences."""
    return pack_best_fit(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_one_per_class),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the placed pieces")
    given = parser.parse_args()
    run(build_session(), given.data_dir).write.parquet(given.output)
