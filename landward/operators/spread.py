"""Parallelism guard for CPU-heavy per-row work (regex on long text, the cipher)."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Inputs of more splits than this are never reshuffled, however many cores there are.
MOST_SPLITS = 32


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition of an input that is read in very few splits.

    A small table stored as one Parquet row group is read by one task; regex or cipher
    work on it would then run on one core. An input of over MOST_SPLITS splits is passed
    through unchanged, so what is shuffled here is never more than that many splits hold.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, MOST_SPLITS):
        return df.repartition(target)
    return df
