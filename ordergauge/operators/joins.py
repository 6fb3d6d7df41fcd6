"""Joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"

# Maximum number of (word index, bitmask) rows in a Bloom filter, regardless of the key count.
_SIEVE_WORDS = 2**19


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    AQE splits a skewed partition only if both sides read directly from a shuffle and nothing
    downstream relies on the join's partitioning. An input just grouped or joined on the same key
    violates the first condition, and a downstream step on that key violates the second. The hot
    key then silently ends up in one task. Adding a hash of the key to the join keys and dropping
    it afterwards meets both conditions without changing the result.

    Inner joins handle skew on either side. Other join types handle it only on the left, so the
    right side should have few rows per key. No broadcast hint is used, but Spark still broadcasts
    a side that it measures to be small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn(_KEY_HASH, F.hash(*join_keys)) for side in (left, right)
    )
    return left.join(right, [*join_keys, _KEY_HASH], how).drop(_KEY_HASH)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, which should have unique keys."""
    return skew_join(df, keys_df.select(key), key, "left_semi")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Run a selective ``semi_join``, using a Bloom filter to drop non-matching rows at the scan.

    A key set too large to broadcast would force a shuffle of the whole table. Its Bloom filter has
    a bounded size, so it is broadcast first and only rows that pass it are joined. The filter
    saturates at tens of millions of keys and then passes every row. ``keys_df`` is read twice.
    """
    word_index, mask = _bloom_word_and_mask(key)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return semi_join(
        df.join(F.broadcast(bloom_filter), might_contain, "left_semi"), keys_df, key
    )


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is null or not in ``keys_df``, which should have unique keys."""
    return skew_join(df, keys_df.select(key), key, "left_anti")


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def find_new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct batch rows missing from a much larger table, using null-safe equality.

    The table is first filtered to rows matching the batch, so the rest of it is not shuffled.
    """
    row_struct = F.struct(*batch.columns).alias("row")
    batch = batch.select(row_struct).distinct()
    existing = existing.select(row_struct)
    return anti_join(batch, bloom_semi_join(existing, batch, "row"), "row").select(
        "row.*"
    )


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits in that word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(_SIEVE_WORDS - 1), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
