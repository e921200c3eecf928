"""PII policy: latest versions, routes, review queue, history, decisions and rescoring.

The policy holds one row per column per version: the six rates, pii_flag,
review_flag, encryption_type and the audit columns. The latest version of a table
wins (exact table_name, greatest stamp, repeats once). Policy fails closed: a table
goes to review when it has no policy, when a review is pending, when a registered
column has no policy row, or when a flagged column has vanished (perhaps renamed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landward.operators.registry import latest_registered, latest_version
from landward.operators.scoring import NOT_IDENTIFIED, PII_THRESHOLD, RATE_COLUMNS, max_rate

POLICY_SCHEMA = ("table_name string, column_name string, ip_rate double, time_rate double, "
                 "phone_rate double, link_rate double, date_rate double, email_rate double, "
                 "pii_flag boolean, review_flag boolean, encryption_type string, "
                 "update_user_name string, update_time_stamp bigint")
POLICY_COLUMNS = ["table_name", "column_name", *RATE_COLUMNS, "pii_flag", "review_flag",
                  "encryption_type", "update_user_name", "update_time_stamp"]


def latest_policy(policy: DataFrame) -> DataFrame:
    return latest_version(policy)


def policy_lookup(policy: DataFrame) -> DataFrame:
    """Flagged columns of each latest version and their format (lower-cased, trimmed;
    the least text when flagged rows disagree)."""
    flagged = latest_policy(policy).filter(F.col("pii_flag"))
    return flagged.groupBy("table_name", "column_name").agg(
        F.min(F.lower(F.trim("encryption_type"))).alias("encryption_type"))


def unpoliced_columns(registry: DataFrame, policy: DataFrame) -> DataFrame:
    """Columns of each latest registered version with no row in the latest policy version."""
    reg = latest_registered(registry).groupBy("table_name", "column_name").agg(
        F.min("column_number").cast("int").alias("column_number"))
    pol = latest_policy(policy).select("table_name", "column_name").distinct()
    return reg.join(pol, ["table_name", "column_name"], "left_anti")


def vanished_flagged_columns(registry: DataFrame, policy: DataFrame) -> DataFrame:
    """Flagged columns of the latest policy absent from the latest registered version."""
    reg = latest_registered(registry)
    reg_cols = reg.select("table_name", "column_name").distinct()
    reg_stamp = reg.groupBy("table_name").agg(F.max("update_time_stamp").alias("registry_stamp"))
    pol = latest_policy(policy).filter(F.col("pii_flag")).groupBy("table_name", "column_name").agg(
        F.max("update_time_stamp").alias("policy_stamp"))
    return (pol.join(reg_stamp, "table_name")
            .join(reg_cols, ["table_name", "column_name"], "left_anti")
            .select("table_name", "column_name", "policy_stamp", "registry_stamp"))


def table_facts(registry: DataFrame, policy: DataFrame) -> DataFrame:
    """Per known table: latest stamps, counts and the four review conditions."""
    tables = registry.select("table_name").union(policy.select("table_name")).distinct()
    reg = latest_registered(registry).groupBy("table_name").agg(
        F.max("update_time_stamp").alias("registry_stamp"),
        F.count_distinct("column_number").cast("int").alias("column_count"))
    latest = latest_policy(policy)
    pol = latest.groupBy("table_name").agg(
        F.max("update_time_stamp").alias("policy_stamp"),
        F.bool_or("review_flag").alias("any_review"),
        F.bool_or("pii_flag").alias("any_pii"),
        F.count_distinct(F.when(F.col("pii_flag"), F.col("column_name"))).cast("int")
        .alias("flagged_columns"))
    formats = policy_lookup(policy).groupBy("table_name").agg(
        F.array_sort(F.collect_set("encryption_type")).alias("masked_formats"))
    unpoliced = unpoliced_columns(registry, policy).select("table_name").distinct() \
        .withColumn("has_unpoliced", F.lit(True))
    vanished = vanished_flagged_columns(registry, policy).select("table_name").distinct() \
        .withColumn("has_vanished", F.lit(True))
    facts = (tables.join(reg, "table_name", "left").join(pol, "table_name", "left")
             .join(formats, "table_name", "left").join(unpoliced, "table_name", "left")
             .join(vanished, "table_name", "left"))
    no_policy = F.col("policy_stamp").isNull()
    unp = F.coalesce("has_unpoliced", F.lit(False)) & F.col("registry_stamp").isNotNull()
    van = F.coalesce("has_vanished", F.lit(False))
    reason = (F.when(no_policy, F.lit("no_policy"))
              .when(F.coalesce("any_review", F.lit(False)), F.lit("review_flag"))
              .when(unp, F.lit("unpoliced_column"))
              .when(van, F.lit("vanished_flag")))
    route = (F.when(reason.isNotNull(), F.lit("review"))
             .when(F.coalesce("any_pii", F.lit(False)), F.lit("masked"))
             .otherwise(F.lit("non_pii")))
    return facts.select(
        "table_name", "registry_stamp", "policy_stamp", "column_count",
        F.coalesce("flagged_columns", F.lit(0)).alias("flagged_columns"),
        F.coalesce("masked_formats", F.array().cast("array<string>")).alias("masked_formats"),
        reason.alias("reason"), route.alias("route"))


def route_decision(registry: DataFrame, policy: DataFrame) -> DataFrame:
    return table_facts(registry, policy).select("table_name", "route")


def review_queue(registry: DataFrame, policy: DataFrame) -> DataFrame:
    """Tables waiting for review, the first reason that holds, and since when."""
    facts = table_facts(registry, policy).filter(F.col("route") == "review")
    versions = policy.groupBy("table_name", "update_time_stamp").agg(
        F.bool_or("review_flag").alias("has_review"))
    newest_first = Window.partitionBy("table_name").orderBy(F.col("update_time_stamp").desc())
    breaks = F.sum(F.when(F.col("has_review"), 0).otherwise(1)).over(
        newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = (versions.withColumn("_breaks", breaks).filter(F.col("_breaks") == 0)
           .groupBy("table_name").agg(F.min("update_time_stamp").alias("run_start")))
    out = facts.join(run, "table_name", "left")
    since = F.when(F.col("reason") == "review_flag", F.col("run_start")).otherwise(F.col("registry_stamp"))
    return out.select("table_name", "reason", since.alias("pending_since"),
                      F.col("flagged_columns").cast("int"))


def inventory_summary(registry: DataFrame, policy: DataFrame) -> DataFrame:
    return table_facts(registry, policy).select(
        "table_name", "registry_stamp", "policy_stamp", "column_count",
        F.col("flagged_columns").cast("int"), "masked_formats", "route")


def change_history(policy: DataFrame) -> DataFrame:
    """How each column's flags and format changed between consecutive policy versions."""
    cols = policy.groupBy("table_name", "update_time_stamp", "column_name").agg(
        F.bool_or("pii_flag").alias("pii"), F.bool_or("review_flag").alias("review"),
        F.min("encryption_type").alias("enc"))
    stamps = cols.select("table_name", "update_time_stamp").distinct()
    order = Window.partitionBy("table_name").orderBy("update_time_stamp")
    pairs = (stamps.withColumn("previous_stamp", F.lag("update_time_stamp").over(order))
             .filter(F.col("previous_stamp").isNotNull()))
    keys = ["table_name", "update_time_stamp", "previous_stamp", "column_name"]
    new = pairs.join(cols, ["table_name", "update_time_stamp"]).select(
        *keys, F.struct("pii", "review", "enc").alias("n"))
    old = pairs.join(cols.withColumnRenamed("update_time_stamp", "previous_stamp"),
                     ["table_name", "previous_stamp"]).select(
        *keys, F.struct("pii", "review", "enc").alias("o"))
    both = new.join(old, keys, "full").filter(~F.col("n").eqNullSafe(F.col("o")))
    return both.select(
        "table_name", "column_name", "update_time_stamp", "previous_stamp",
        F.col("o.pii").alias("old_pii_flag"), F.col("n.pii").alias("new_pii_flag"),
        F.col("o.review").alias("old_review_flag"), F.col("n.review").alias("new_review_flag"),
        F.col("o.enc").alias("old_encryption_type"), F.col("n.enc").alias("new_encryption_type"))


def interrupted_loads(registry: DataFrame, policy: DataFrame) -> DataFrame:
    """Registered versions with no policy version at the same stamp, and what to do."""
    versions = registry.select("table_name", "update_time_stamp", "column_number").distinct()
    counts = versions.groupBy("table_name", "update_time_stamp").agg(
        F.count_distinct("column_number").cast("int").alias("column_count"))
    scored = policy.select("table_name", "update_time_stamp").distinct()
    missing = counts.join(scored, ["table_name", "update_time_stamp"], "left_anti")
    latest = registry.groupBy("table_name").agg(F.max("update_time_stamp").alias("_latest"))
    return missing.join(latest, "table_name").select(
        "table_name", "update_time_stamp", "column_count",
        F.when(F.col("update_time_stamp") == F.col("_latest"), F.lit("rescore"))
        .otherwise(F.lit("skip")).alias("action"))


def rescore(rates: DataFrame, previous: DataFrame, user: str, stamp: int,
            threshold: float = PII_THRESHOLD) -> DataFrame:
    """A new policy version from fresh rates, carrying earlier hand flags forward.

    rates: table_name, column_name and the six rates of the incoming columns.
    previous: the tables' previous latest policy versions (may be empty).
    A column is flagged when its greatest rate reaches the threshold or it was flagged
    before; a flagged column keeps its earlier chosen format. The table needs review
    when anything is flagged, a flagged column has vanished, or a review was pending.
    """
    prev_cols = previous.groupBy("table_name", "column_name").agg(
        F.bool_or("pii_flag").alias("was_flagged"),
        F.min(F.when(F.col("encryption_type") != NOT_IDENTIFIED, F.col("encryption_type")))
        .alias("prev_enc"))
    prev_tables = previous.groupBy("table_name").agg(F.bool_or("review_flag").alias("was_review"))
    vanished = (prev_cols.filter(F.col("was_flagged"))
                .join(rates.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")
                .select("table_name").distinct().withColumn("lost_flag", F.lit(True)))
    scored = rates.join(prev_cols, ["table_name", "column_name"], "left")
    flag = (F.coalesce(max_rate() >= F.lit(threshold), F.lit(False))
            | F.coalesce("was_flagged", F.lit(False)))
    scored = scored.withColumn("pii_flag", flag)
    scored = scored.join(prev_tables, "table_name", "left").join(vanished, "table_name", "left")
    table_w = Window.partitionBy("table_name")
    review = (F.bool_or("pii_flag").over(table_w) | F.coalesce("lost_flag", F.lit(False))
              | F.coalesce("was_review", F.lit(False)) | F.bool_or(F.col("ip_rate").isNull()).over(table_w))
    enc = F.when(F.col("pii_flag") & F.col("prev_enc").isNotNull(), F.col("prev_enc")) \
        .otherwise(F.lit(NOT_IDENTIFIED))
    return scored.select(
        "table_name", "column_name", *RATE_COLUMNS, "pii_flag", review.alias("review_flag"),
        enc.alias("encryption_type"), F.lit(user).alias("update_user_name"),
        F.lit(stamp).cast("bigint").alias("update_time_stamp"))


def apply_decisions(policy: DataFrame, decisions: DataFrame, user: str, stamp: int
                    ) -> tuple[DataFrame, DataFrame]:
    """Apply reviewers' decisions to each table's latest policy version.

    Returns (new policy rows, rejected decisions with a reason). A decision applies when
    its table_name matches exactly, it is not older than the latest version, and its
    column (if any) exists in the version. Decisions take effect in order of
    (decided_at, decision_id); a later non-NULL value overrides. A flag or format counts
    for the column that the decision names; a decision without a column can only release
    the table. Any applicable release clears the review flag.
    """
    latest = latest_policy(policy)
    version = latest.groupBy("table_name", "column_name").agg(
        *[F.max(c).alias(c) for c in RATE_COLUMNS],
        F.bool_or("pii_flag").alias("pii_flag"), F.bool_or("review_flag").alias("review_flag"),
        F.min("encryption_type").alias("encryption_type"),
        F.max("update_time_stamp").alias("policy_stamp"))
    stamps = version.groupBy("table_name").agg(F.max("policy_stamp").alias("policy_stamp"))
    cols = version.select(F.col("table_name").alias("_tbl"), F.col("column_name").alias("_col")) \
        .withColumn("_exists", F.lit(True))
    dec = decisions.distinct().join(stamps, "table_name", "left")
    checked = dec.join(cols, (dec["table_name"] == cols["_tbl"]) & (dec["column_name"] == cols["_col"]),
                       "left").drop("_tbl")
    reason = (F.when(F.col("policy_stamp").isNull(), F.lit("unknown_table"))
              .when(F.col("decided_at") < F.col("policy_stamp"), F.lit("older_than_policy"))
              .when(F.col("column_name").isNotNull() & F.col("_exists").isNull(), F.lit("unknown_column")))
    checked = checked.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "decision_id", "table_name", "column_name", "decided_by", "decided_at", "reason")
    ok = checked.filter(F.col("reason").isNull()).drop("reason", "_col", "_exists", "policy_stamp")
    per_column = ok.filter(F.col("column_name").isNotNull())
    order = F.struct("decided_at", "decision_id")
    last = per_column.groupBy("table_name", "column_name").agg(
        F.max_by("pii_flag", F.when(F.col("pii_flag").isNotNull(), order)).alias("d_pii"),
        F.max_by("encryption_type", F.when(F.col("encryption_type").isNotNull(), order)).alias("d_enc"))
    released = ok.groupBy("table_name").agg(F.bool_or("release_review").alias("released"))
    touched = ok.select("table_name").distinct()
    out = (version.join(touched, "table_name", "left_semi")
           .join(last, ["table_name", "column_name"], "left").join(released, "table_name", "left"))
    return out.select(
        "table_name", "column_name", *RATE_COLUMNS,
        F.coalesce("d_pii", "pii_flag").alias("pii_flag"),
        F.when(F.coalesce("released", F.lit(False)), F.lit(False)).otherwise(F.col("review_flag"))
        .alias("review_flag"),
        F.coalesce("d_enc", "encryption_type").alias("encryption_type"),
        F.lit(user).alias("update_user_name"), F.lit(stamp).cast("bigint").alias("update_time_stamp")
    ), rejected
