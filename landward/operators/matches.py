"""Match lists of the six detectors over a text column, in wide and long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landward.functions.patterns import LIST_KINDS, extract, extract_all


def matches_of_kind(df: DataFrame, key: str, text_col: str, kind: str) -> DataFrame:
    """key and `matches`: every match of one kind, left to right, duplicates kept."""
    return df.select(key, extract(text_col, kind).alias("matches"))


def matches_wide(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """key and six lists: times, ips, phones, links, dates, emails."""
    return df.select(key, extract_all(text_col).alias("m")).select(key, "m.*")


def matches_long(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """One row per match: key, kind, 1-based position within its list, match text."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), extract(text_col, k).alias("found"))
                      for k in LIST_KINDS])
    per_kind = df.select(key, F.explode(kinds).alias("k")).select(key, "k.kind", "k.found")
    return (per_kind.select(key, "kind", F.posexplode("found").alias("pos", "match"))
            .select(key, "kind", (F.col("pos") + 1).cast("int").alias("position"), "match"))


def top_values(long_matches: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most frequent match texts per kind, ties broken by text.

    Counts are built by two partial-aggregated group-bys (per key, then per text), so a
    value shared by a third of all rows is combined map-side. The rank filter lets
    Spark keep only the top k per kind in every task before the final window.
    """
    per_key = long_matches.groupBy("kind", "match", key).agg(F.count(F.lit(1)).alias("n"))
    per_text = per_key.groupBy("kind", "match").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("notes"))
    order = Window.partitionBy("kind").orderBy(F.col("occurrences").desc(), F.col("match").asc())
    ranked = per_text.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "kind", F.col("rank").cast("int").alias("rank"), "match", "occurrences", "notes")


def match_counts(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """key and the number of matches of each kind (`<kind>_count`)."""
    return df.select(key, *[F.size(extract(text_col, k)).cast("int").alias(f"{k}_count")
                            for k in ("ip", "time", "phone", "link", "date", "email")])
