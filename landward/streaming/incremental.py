"""Incremental column profiles and hit rates over a stream, exactly once.

Each micro-batch is reduced to small mergeable partial aggregates (counts, NULLs,
min and max text, length sums, detector hit counts) and, for exact distinct counts,
to digests of the values that no batch had before. Both are written under the state
folder in a partition named after the batch id, with overwrite: a batch replayed after
a failure replaces its own partials, and the stream checkpoint records which input files
each batch consumed. The running result is the merge of all partials, so late or repeated
rows count exactly like any other row and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landward.functions.patterns import RATE_KINDS, has_match
from landward.operators.columns import col, text
from landward.streaming.seen import SeenValues


def _partials(batch: DataFrame, rates: bool, profile: bool) -> DataFrame:
    names = batch.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(names):
        t = text(n)
        if profile:
            length = F.length(t)
            aggs += [F.count_if(col(n).isNull()).alias(f"n{i}"), F.min(t).alias(f"lo{i}"),
                     F.max(t).alias(f"hi{i}"), F.min(length).alias(f"ml{i}"),
                     F.max(length).alias(f"xl{i}"), F.sum(length).alias(f"sl{i}")]
        if rates:
            aggs += [F.count_if(has_match(t, k)).alias(f"{k}{i}") for k in RATE_KINDS]
    one = batch.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        fields = [F.lit(n).alias("column_name"), F.col("rows")]
        if profile:
            fields += [F.col(f"n{i}").alias("nulls"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
                       F.col(f"ml{i}").alias("minlen"), F.col(f"xl{i}").alias("maxlen"),
                       F.col(f"sl{i}").cast("bigint").alias("sumlen")]
        if rates:
            fields += [F.col(f"{k}{i}").alias(f"{k}_hits") for k in RATE_KINDS]
        structs.append(F.struct(*fields))
    return one.select(F.inline(F.array(*structs)))


def run_incremental(stream: DataFrame, state: str, checkpoint: str, rates: bool, profile: bool,
                    distinct: bool) -> None:
    """Drain the stream (available-now trigger), writing per-batch partials under `state`."""

    seen = SeenValues(stream.sparkSession, f"{state}/seen")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _partials(batch, rates, profile).write.mode("overwrite").parquet(f"{state}/partials/batch={batch_id}")
        if distinct:
            seen.add(batch, batch_id)

    query = (stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def merged_profile(spark: SparkSession, state: str, distinct: bool = True) -> DataFrame:
    """The profile of everything the stream has delivered so far."""
    p = spark.read.parquet(f"{state}/partials")
    merged = p.groupBy("column_name").agg(
        F.sum("rows").cast("bigint").alias("number_of_rows"), F.sum("nulls").alias("nulls"),
        F.min("lo").alias("minimum_value"), F.max("hi").alias("maximum_value"),
        F.min("minlen").cast("int").alias("minimum_length"), F.max("maxlen").cast("int").alias("maximum_length"),
        F.sum("sumlen").alias("sumlen"))
    nonnull = F.col("number_of_rows") - F.col("nulls")
    out = merged.select(
        "column_name", "number_of_rows",
        F.try_divide(F.col("nulls"), F.col("number_of_rows")).cast("double").alias("percent_missing"),
        "minimum_value", "maximum_value", "minimum_length",
        F.when(nonnull > 0, F.col("sumlen") / nonnull).cast("double").alias("average_length"),
        "maximum_length")
    if distinct:
        last = p.agg(F.max("batch")).first()[0]
        counts = SeenValues(spark, f"{state}/seen").before(last + 1).groupBy("column_name").agg(F.count(F.lit(1)).alias("number_of_unique_values"))
        out = out.join(counts, "column_name", "left").withColumn(
            "number_of_unique_values", F.coalesce("number_of_unique_values", F.lit(0)).cast("bigint"))
    return out


def merged_rates(spark: SparkSession, state: str) -> DataFrame:
    p = spark.read.parquet(f"{state}/partials")
    merged = p.groupBy("column_name").agg(F.sum("rows").alias("rows"),
                                          *[F.sum(f"{k}_hits").alias(f"{k}_hits") for k in RATE_KINDS])
    return merged.select("column_name", *[
        F.try_divide(F.col(f"{k}_hits"), F.col("rows")).cast("double").alias(f"{k}_rate") for k in RATE_KINDS])
