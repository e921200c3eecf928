"""PII scoring: detector hit rates per column, column flags and the draft policy.

A row hits a kind when the column's text holds at least one match. A rate is hits
over all rows (NULL is a miss but counts), so an empty table has NULL rates. A
column is flagged when any single rate reaches the threshold; rates are not summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landward.functions.patterns import RATE_KINDS
from landward.operators.columns import column_stats

PII_THRESHOLD = 0.35
RATE_COLUMNS = [f"{k}_rate" for k in RATE_KINDS]
NOT_IDENTIFIED = "Not Identified"

POLICY_COLUMNS = ["table_name", "column_name", *RATE_COLUMNS, "pii_flag", "review_flag",
                  "encryption_type", "update_user_name", "update_time_stamp"]


def hit_rates(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """column_name and the six rates, from one scan of `df`."""
    stats = stats if stats is not None else column_stats(df, profile=False)
    return stats.select("column_name", *RATE_COLUMNS)


def max_rate(prefix: str = "") -> Column:
    return F.greatest(*[F.col(prefix + c) for c in RATE_COLUMNS])


def pii_flags(rates: DataFrame, threshold: float = PII_THRESHOLD) -> DataFrame:
    """column_name, max_rate, pii_flag (NULL when the rates are NULL)."""
    m = max_rate()
    return rates.select("column_name", m.alias("max_rate"), (m >= F.lit(threshold)).alias("pii_flag"))


def draft_policy(rates: DataFrame, table: str, user: str, stamp: int,
                 threshold: float = PII_THRESHOLD) -> DataFrame:
    """A first policy version: rates, flags, and one review flag for the whole table.

    review_flag is true on every row when any column is flagged or the table is empty
    (NULL rates), since then nothing has been checked.
    """
    flag = F.coalesce(max_rate() >= F.lit(threshold), F.lit(False))
    empty = F.col("ip_rate").isNull()
    scored = rates.select(F.lit(table).alias("table_name"), "column_name", *RATE_COLUMNS,
                          flag.alias("pii_flag"), empty.alias("_empty"))
    # one row per column, so the per-table window holds a handful of rows
    review = F.bool_or(F.col("pii_flag") | F.col("_empty")).over(Window.partitionBy("table_name"))
    return scored.select(
        "table_name", "column_name", *RATE_COLUMNS, "pii_flag",
        F.coalesce(review, F.lit(False)).alias("review_flag"),
        F.lit(NOT_IDENTIFIED).alias("encryption_type"),
        F.lit(user).alias("update_user_name"), F.lit(stamp).cast("bigint").alias("update_time_stamp"))


def sampled_rates(df: DataFrame, table: str, min_rows: int = 10000, seed: int | None = None,
                  threshold: float = PII_THRESHOLD) -> DataFrame:
    """Six rates estimated on a uniform Bernoulli sample of about `min_rows` rows.

    The fraction is chosen from the row count (one cheap metadata-only count for
    Parquet) with head-room so the sample holds at least `min_rows` rows with high
    probability; tables of at most `min_rows` rows are scored whole, exactly.
    """
    total = df.count()
    if total <= min_rows:
        sample = df
    else:
        # mean + 6 standard deviations of a binomial sample stays above min_rows
        want = min_rows + 6 * (min_rows ** 0.5) + 100
        fraction = min(1.0, want / total)
        sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    stats = column_stats(sample, profile=False)
    return stats.select(
        F.lit(table).alias("table_name"), "column_name", *RATE_COLUMNS,
        F.col("number_of_rows").alias("sample_rows"),
        (max_rate() >= F.lit(threshold)).alias("pii_flag"))
