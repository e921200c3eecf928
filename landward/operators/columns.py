"""One-pass column statistics: profile figures and detector hit counts together.

A table is scanned once by a single global aggregate holding, for every column, its
NULL count, text range, length figures and the six detector hit counts. The one-row
result is turned into one row per column with `inline`, inside the plan. Exact
distinct counts need a shuffle of their own and are a separate branch
(`distinct_counts`), so that the wide aggregate stays a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landward.functions.patterns import RATE_KINDS, has_match


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def text(name: str) -> Column:
    """A column's value as Spark renders it as text."""
    return col(name).cast("string")


def column_stats(df: DataFrame, *, profile: bool = True, rates: bool = True,
                 columns: list[str] | None = None, distinct_error: float | None = None) -> DataFrame:
    """One row per column, from one scan of `df`.

    Output columns: column_name, data_type, number_of_rows, and when `profile`:
    missing_count, percent_missing, minimum_value, maximum_value, minimum_length,
    average_length, maximum_length; when `rates`: ip_rate ... email_rate; with
    `distinct_error`: approx_unique_values, an estimate with that relative error, NULL
    counting as one value.
    """
    names = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        t = text(name)
        if profile:
            length = F.length(t)
            aggs += [
                F.count_if(col(name).isNull()).alias(f"n{i}"),
                F.min(t).alias(f"lo{i}"),
                F.max(t).alias(f"hi{i}"),
                F.min(length).alias(f"ml{i}"),
                F.avg(length).alias(f"al{i}"),
                F.max(length).alias(f"xl{i}"),
            ]
        if rates:
            aggs += [F.count_if(has_match(t, k)).alias(f"{k}{i}") for k in RATE_KINDS]
        if distinct_error is not None:
            aggs.append((F.approx_count_distinct(t, distinct_error) + F.bool_or(t.isNull()).cast("int")).alias(f"u{i}"))
    one_row = df.agg(*aggs)
    rows = F.col("rows")
    structs = []
    for i, name in enumerate(names):
        fields = [F.lit(name).alias("column_name"), F.lit(types[name]).alias("data_type"),
                  rows.alias("number_of_rows")]
        if profile:
            fields += [
                F.col(f"n{i}").alias("missing_count"),
                F.try_divide(F.col(f"n{i}"), rows).cast("double").alias("percent_missing"),
                F.col(f"lo{i}").alias("minimum_value"),
                F.col(f"hi{i}").alias("maximum_value"),
                F.col(f"ml{i}").cast("int").alias("minimum_length"),
                F.col(f"al{i}").cast("double").alias("average_length"),
                F.col(f"xl{i}").cast("int").alias("maximum_length"),
            ]
        if rates:
            fields += [F.try_divide(F.col(f"{k}{i}"), rows).cast("double").alias(f"{k}_rate")
                       for k in RATE_KINDS]
        if distinct_error is not None:
            fields.append(F.coalesce(f"u{i}", F.lit(0)).cast("bigint").alias("approx_unique_values"))
        structs.append(F.struct(*fields))
    return one_row.select(F.inline(F.array(*structs)))


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct texts per column, NULL counting as one value.

    Columns are unpivoted to (column_name, value) pairs and de-duplicated with a
    two-phase hash aggregate: the map side collapses repeats (hot values included)
    before the shuffle, so the shuffle carries at most one row per distinct value
    per task.
    """
    names = columns or df.columns
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, number_of_unique_values bigint")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), text(n).alias("value")) for n in names
    ])).alias("p")).select("p.column_name", "p.value")
    # Long texts are told apart by their digests, so that no text is shuffled.
    key = F.when(F.length("value") > 64, F.sha2("value", 256)).otherwise(F.col("value"))
    counts = (pairs.select("column_name", key.alias("value"), (F.length("value") > 64).alias("long")).distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")))
    every = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return every.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("number_of_unique_values"))
