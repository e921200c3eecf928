"""Schema registry: snapshots, latest versions, drift checks and version history.

The registry holds one row per column per version: table_name, column_name,
column_number (1-based), data_type (Spark simple type), update_user_name and
update_time_stamp. A version is all rows of one exact table_name at one stamp;
exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REGISTRY_SCHEMA = ("table_name string, column_name string, column_number int, data_type string, "
                   "update_user_name string, update_time_stamp bigint")
SNAPSHOT_SCHEMA = "table_name string, column_number int, column_name string, data_type string"


def snapshot(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """One row per top-level column: table_name, column_number, column_name, data_type.

    Built from the schema alone (no data is read); nullability and nested fields are ignored.
    """
    rows = [(table, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def latest_version(control: DataFrame) -> DataFrame:
    """Each table's rows at its greatest update_time_stamp (exact name), repeats once.

    Control histories are small (columns times versions per table), so the per-table
    window holds little.
    """
    latest = F.max("update_time_stamp").over(Window.partitionBy("table_name"))
    return (control.withColumn("_latest", latest)
            .filter(F.col("update_time_stamp") == F.col("_latest")).drop("_latest").distinct())


def latest_registered(registry: DataFrame) -> DataFrame:
    """Distinct (table_name, column_number, column_name, data_type) of each latest version."""
    return latest_version(registry.select("table_name", "column_number", "column_name", "data_type",
                                          "update_time_stamp"))


def _entries(versions: DataFrame, keys: list[str]) -> DataFrame:
    """One entry per position: the lowest (name, type) and whether rows disagree there."""
    return versions.groupBy(*keys, "column_number").agg(
        F.min(F.struct("column_name", "data_type")).alias("e"),
        (F.count_distinct("column_name", "data_type") > 1).alias("conflict"))


def drift_check(incoming: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-position comparison of incoming snapshots with each table's latest version.

    Columns: table_name, column_number, registered_name, registered_type,
    incoming_name, incoming_type, differs, verdict (new, changed or unchanged).
    """
    tables = incoming.select("table_name").distinct()
    latest = latest_registered(registry.join(F.broadcast(tables), "table_name", "left_semi"))
    reg = _entries(latest, ["table_name"]).select(
        "table_name", "column_number", F.col("e.column_name").alias("registered_name"),
        F.col("e.data_type").alias("registered_type"), "conflict")
    inc = incoming.select("table_name", "column_number", F.col("column_name").alias("incoming_name"),
                          F.col("data_type").alias("incoming_type"))
    known = reg.select("table_name").distinct().withColumn("_known", F.lit(True))
    joined = inc.join(reg, ["table_name", "column_number"], "full")
    joined = joined.join(F.broadcast(known), "table_name", "left")
    differs = (F.col("registered_name").isNull() | F.col("incoming_name").isNull()
               | (F.col("registered_name") != F.col("incoming_name"))
               | (F.col("registered_type") != F.col("incoming_type"))
               | F.coalesce(F.col("conflict"), F.lit(False)))
    out = joined.withColumn("differs", differs)
    any_diff = F.bool_or("differs").over(Window.partitionBy("table_name"))
    verdict = (F.when(F.col("_known").isNull(), F.lit("new"))
               .when(any_diff, F.lit("changed")).otherwise(F.lit("unchanged")))
    return out.select("table_name", F.col("column_number").cast("int"), "registered_name",
                      "registered_type", "incoming_name", "incoming_type", "differs",
                      verdict.alias("verdict"))


def verdicts(drift: DataFrame) -> DataFrame:
    return drift.select("table_name", "verdict").distinct()


def new_versions(incoming: DataFrame, drift: DataFrame, user: str, stamp: int) -> DataFrame:
    """Audited registry rows for the incoming tables whose verdict is new or changed."""
    changed = verdicts(drift).filter(F.col("verdict") != "unchanged").select("table_name")
    return incoming.join(changed, "table_name", "left_semi").select(
        "table_name", "column_name", F.col("column_number").cast("int"), "data_type",
        F.lit(user).alias("update_user_name"), F.lit(stamp).cast("bigint").alias("update_time_stamp"))


def history_diff(registry: DataFrame) -> DataFrame:
    """What changed at each position between consecutive versions of every table."""
    versions = registry.select("table_name", "update_time_stamp", "column_number", "column_name",
                               "data_type").distinct()
    entries = _entries(versions, ["table_name", "update_time_stamp"]).select(
        "table_name", "update_time_stamp", "column_number", "e")
    stamps = versions.select("table_name", "update_time_stamp").distinct()
    order = Window.partitionBy("table_name").orderBy("update_time_stamp")
    pairs = (stamps.withColumn("previous_stamp", F.lag("update_time_stamp").over(order))
             .filter(F.col("previous_stamp").isNotNull()))
    new = pairs.join(entries, ["table_name", "update_time_stamp"]).select(
        "table_name", "update_time_stamp", "previous_stamp", "column_number", F.col("e").alias("n"))
    old = pairs.join(entries.withColumnRenamed("update_time_stamp", "previous_stamp"),
                     ["table_name", "previous_stamp"]).select(
        "table_name", "update_time_stamp", "previous_stamp", "column_number", F.col("e").alias("o"))
    both = new.join(old, ["table_name", "update_time_stamp", "previous_stamp", "column_number"], "full")
    return both.filter(~F.col("n").eqNullSafe(F.col("o"))).select(
        "table_name", "update_time_stamp", F.col("column_number").cast("int"), "previous_stamp",
        F.col("o.column_name").alias("old_name"), F.col("o.data_type").alias("old_type"),
        F.col("n.column_name").alias("new_name"), F.col("n.data_type").alias("new_type"))
