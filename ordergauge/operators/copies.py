"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, count_col: str, run_length: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``copy_no``.

    Counts must be positive. Those above ``run_length`` are split into chunks and distributed
    across all shuffle partitions, so no single array or task has to hold every copy.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = F.lit(1).cast("long")
    needs_split = F.col(count_col) > run_length
    chunk_starts = F.sequence(one, F.col(count_col), F.lit(run_length).cast("long"))
    split_df = df.where(needs_split).withColumn("_first", F.explode(chunk_starts))
    # Set the partition count explicitly: chunks are tiny in bytes, so AQE would coalesce them.
    repartitioned = split_df.repartition(num_partitions, *split_df.columns)
    chunks = df.where(~needs_split).withColumn("_first", one).unionByName(repartitioned)
    chunk_end = F.least(F.col(count_col), F.col("_first") + (run_length - 1))
    return chunks.select(
        *df.columns, F.explode(F.sequence("_first", chunk_end)).alias("copy_no")
    )
