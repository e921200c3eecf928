"""Columns that vanished from a feed, matched with new ones that hold the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.operators.columns import col


def _values(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(name, value): the distinct values of some columns, as text."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells)).filter("value is not null").distinct()


def renamed_columns(earlier: DataFrame, later: DataFrame, flagged: list[str]) -> DataFrame:
    """(column_name, candidate, overlap) for each flagged column that the later load lacks.

    `candidate` is the column that only the later load has whose distinct values overlap most: those
    in both columns over those in either. Of equals the first by name counts; without any common
    value it is null, and overlap 0. Names match exactly.
    """
    spark = earlier.sparkSession
    gone = sorted({c for c in flagged if c in earlier.columns and c not in later.columns})
    new = [c for c in later.columns if c not in earlier.columns]
    lost = spark.createDataFrame([(c,) for c in gone], "column_name string")
    if not gone or not new:
        return lost.selectExpr("column_name", "cast(null as string) candidate", "0D overlap")
    before, after = _values(earlier, gone, "column_name"), _values(later, new, "candidate")
    common = before.join(after, "value").groupBy("column_name", "candidate").agg(F.count("*").alias("both"))
    sizes = [before.groupBy("column_name").agg(F.count("*").alias("old")), after.groupBy("candidate").agg(F.count("*").alias("new"))]
    overlap = F.col("both") / (F.col("old") + F.col("new") - F.col("both"))
    best = (common.join(sizes[0], "column_name").join(sizes[1], "candidate").withColumn("overlap", overlap)
            .groupBy("column_name").agg(F.min(F.struct((-F.col("overlap")).alias("less"), "candidate")).alias("best")))
    return lost.join(best, "column_name", "left").select(
        "column_name", F.col("best.candidate").alias("candidate"), F.coalesce(-F.col("best.less"), F.lit(0.0)).alias("overlap"))


def name_in_queue(queue: DataFrame, table: str, found: DataFrame) -> DataFrame:
    """The review queue with `likely_renamed`: for one table, its vanished columns and their candidates."""
    names = found.filter("candidate is not null").agg(F.sort_array(F.collect_list(F.struct(
        "column_name", "candidate", "overlap"))).alias("likely_renamed")).withColumn("table_name", F.lit(table))
    return queue.join(names, "table_name", "left")
