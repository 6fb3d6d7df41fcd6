"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the incidence matrix of documents by n-grams, A times its transpose gives all pairwise
overlaps. The rows of A are partitioned into blocks of bounded size, and each tile of the product is
computed only from rows that could have a match in it given the size bounds. A tile accumulates
overlap counts, drops pairs below the minimum overlap for their sizes, and returns one row per
document instead of one per pair. This spreads a large group of near duplicates across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.llm.corpus import broadcast_if_small, deduplicate_by_doc_id
from ordergauge.llm.incidence import build_matrix_rows, build_row_summaries
from ordergauge.llm.tile_product import LINKS_SCHEMA, compute_tile_links
from ordergauge.operators.components import find_connected_components
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import skew_join
from ordergauge.sources.scratch import materialize, workspace

BLOCK_ROWS = 2048
BLOCK_ENTRIES = 500_000


def cluster_by_similarity(
    docs: DataFrame, ngram: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents by linking pairs whose n-gram Jaccard similarity is at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
    component) and ``n_links`` (the number of other documents directly linked) for each document.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``ngram`` words forms one n-gram; a null or blank text has no n-grams and no links. N-grams
    are compared by 64-bit hash. Rows with a null ID are dropped, and rows that share an ID are
    deduplicated to the lexicographically greatest text.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if ngram < 1 or not 0 < percent <= 100:
        raise ValueError("ngram has to be positive, and percent from 1 to 100")
    docs = deduplicate_by_doc_id(docs)
    with workspace(docs.sparkSession) as checkpoint:
        summaries = checkpoint(build_row_summaries(docs, ngram, percent))
        candidates = summaries.where(F.size("leads") > 0)
        candidate_docs = docs.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
        rows = checkpoint(
            build_matrix_rows(candidate_docs, ngram).withColumn(
                "set", F.unhex(F.sha2("entries", 256))
            )
        )

        duplicate_groups = checkpoint(_group_identical_sets(rows))
        representatives = duplicate_groups.where(
            F.col("doc_id") == F.col("first")
        ).join(candidates, "doc_id")
        tile_inputs = _find_candidate_blocks(
            checkpoint(_assign_home_block(representatives))
        ).join(rows.select("doc_id", "entries"), "doc_id")
        links = checkpoint(_compute_similarity_links(tile_inputs, percent))
        return materialize(
            _aggregate_per_document(docs, summaries, duplicate_groups, links)
        )


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, with all its columns.

    Rows with a null ID or no words are kept. Rows that share an ID are kept or dropped together.
    """
    clusters = cluster_by_similarity(docs, ngram, percent)
    ids_to_drop = clusters.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(
        broadcast_if_small(ids_to_drop),
        docs["doc_id"] == ids_to_drop["doc_id"],
        "left_anti",
    )


def _group_identical_sets(rows: DataFrame) -> DataFrame:
    """Return each row's representative ID (``first``) and group size (``copies``) by n-gram set."""
    groups = rows.groupBy("set").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    return skew_join(rows.select("doc_id", "set"), groups, "set").drop("set")


def _assign_home_block(rows: DataFrame) -> DataFrame:
    """Assign each row to one block by ``anchor``, salting large groups to limit block size."""
    load_factor = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_ENTRIES)
    split_counts = rows.groupBy("anchor").agg(F.ceil(load_factor).alias("splits"))
    home_block = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), F.col("splits")))
    return skew_join(rows, split_counts, "anchor").select(
        "doc_id", "copies", "leads", home_block.alias("home")
    )


def _find_candidate_blocks(rows: DataFrame) -> DataFrame:
    """Find each row's ``partners``: the blocks with a row that shares one of its prefix columns."""
    prefix_entries = rows.select(
        "doc_id", "copies", "home", F.explode("leads").alias("lead")
    )
    block_counts = prefix_entries.groupBy("lead", "home").count()
    inverted_index = block_counts.groupBy("lead").agg(
        F.sort_array(F.collect_list("home")).alias("blocks"),
        F.sum("count").alias("rows"),
    )
    matches = skew_join(prefix_entries, inverted_index.where(F.col("rows") > 1), "lead")
    candidate_blocks = F.array_distinct(F.flatten(F.collect_set("blocks")))
    return matches.groupBy("doc_id", "copies", "home").agg(
        candidate_blocks.alias("partners")
    )


def _compute_similarity_links(rows: DataFrame, percent: int) -> DataFrame:
    tile_rows = rows.withColumn("partner", F.explode("partners")).select(
        F.least("home", "partner").alias("low"),
        F.greatest("home", "partner").alias("high"),
        *["home", "doc_id", "copies", "entries"],
    )
    return tile_rows.groupBy("low", "high").applyInArrow(
        lambda tile: compute_tile_links(tile, percent), LINKS_SCHEMA
    )


def _aggregate_per_document(
    docs: DataFrame, summaries: DataFrame, duplicate_groups: DataFrame, links: DataFrame
) -> DataFrame:
    links_and_components = union_all(
        [
            links.select("doc_id", "links"),
            find_connected_components(links, "doc_id", "root"),
        ]
    )
    representative_stats = links_and_components.groupBy(
        F.col("doc_id").alias("first")
    ).agg(F.sum("links").alias("links"), F.min("group_id").alias("group_id"))
    clusters = skew_join(
        duplicate_groups, representative_stats, "first", "left"
    ).select(
        "doc_id",
        F.coalesce("group_id", "first").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    doc_stats = union_all(
        [docs.select("doc_id"), summaries.select("doc_id", "size"), clusters]
    )
    return doc_stats.groupBy("doc_id").agg(
        F.coalesce(F.max("size"), F.lit(0)).alias("n_shingles"),
        F.coalesce(F.max("group_id"), F.col("doc_id")).alias("component_id"),
        F.coalesce(F.max("links"), F.lit(0)).alias("n_links"),
    )
