"""Governance jobs over the control tables and the landed tables.

The landed tables `bike_status`, `patient_information` and `patient_notes` are
registered under the names Bike_Status, Patient_Information and Patient_Notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landward.operators import policy as pol
from landward.operators import distinct, profiling, registry, renames, scoring
from landward.operators.columns import column_stats, distinct_counts
from landward.operators.spread import spread
from landward.session import load_stamp, load_user, read_table, work_root
from landward.sinks.store import LakeStore

LANDED_TABLES = {
    "bike_status": "Bike_Status",
    "patient_information": "Patient_Information",
    "patient_notes": "Patient_Notes",
}


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "schema_registry")


def _policy(spark, data_dir):
    return read_table(spark, data_dir, "pii_policy")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [registry.snapshot(spark, read_table(spark, data_dir, f), t) for f, t in LANDED_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level column of each landed table."""
    return _snapshots(spark, data_dir)


def latest_registered_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered table's latest schema version."""
    return registry.latest_registered(_registry(spark, data_dir))


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position differences between each landed table and its latest registered version."""
    return registry.drift_check(_snapshots(spark, data_dir), _registry(spark, data_dir))


def schema_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between consecutive schema versions of every registered table."""
    return registry.history_diff(_registry(spark, data_dir))


def register_schema_version(spark: SparkSession, data_dir: str, root: str | None = None,
                            user: str | None = None, stamp: int | None = None) -> DataFrame:
    """Append a version for each landed table whose schema is new or changed.

    The registry is copied into a lake store under `root` first; the new rows replace
    any earlier rows of the same table and stamp there. Returns the rows written.
    """
    user = user or load_user(spark)
    stamp = stamp if stamp is not None else load_stamp(spark)
    store = LakeStore(spark, root or work_root(spark, "lake"))
    base = _registry(spark, data_dir)
    store.seed_control("schema_registry", base)
    snaps = _snapshots(spark, data_dir)
    rows = registry.new_versions(snaps, registry.drift_check(snaps, store.read_control("schema_registry")),
                                 user, stamp)
    store.write_control("schema_registry", rows)
    written = store.read_control("schema_registry").filter(F.col("update_time_stamp") == stamp)
    return written.join(rows.select("table_name").distinct(), "table_name", "left_semi")


def unpoliced_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.unpoliced_columns(_registry(spark, data_dir), _policy(spark, data_dir))


def vanished_flagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.vanished_flagged_columns(_registry(spark, data_dir), _policy(spark, data_dir))


def latest_policy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.policy_lookup(_policy(spark, data_dir))


def route_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.route_decision(_registry(spark, data_dir), _policy(spark, data_dir))


def policy_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.change_history(_policy(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.review_queue(_registry(spark, data_dir), _policy(spark, data_dir))


def pii_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pol.inventory_summary(_registry(spark, data_dir), _policy(spark, data_dir))


def resume_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered versions whose policy version was never written, and the action to take."""
    return pol.interrupted_loads(_registry(spark, data_dir), _policy(spark, data_dir))


def rescore_on_drift(spark: SparkSession, data_dir: str, root: str | None = None,
                     user: str | None = None, stamp: int | None = None) -> DataFrame:
    """Score each landed table whose schema is new or changed and append the policy version."""
    user = user or load_user(spark)
    stamp = stamp if stamp is not None else load_stamp(spark)
    reg, policy = _registry(spark, data_dir), _policy(spark, data_dir)
    snaps = _snapshots(spark, data_dir)
    changed = [r.table_name for r in registry.verdicts(registry.drift_check(snaps, reg))
               .filter(F.col("verdict") != "unchanged").collect()]
    rates = None
    for f, t in LANDED_TABLES.items():
        if t not in changed:
            continue
        r = scoring.hit_rates(spread(read_table(spark, data_dir, f))).withColumn("table_name", F.lit(t))
        rates = r if rates is None else rates.unionByName(r)
    if rates is None:
        return spark.createDataFrame([], pol.POLICY_SCHEMA)
    rates = spark.createDataFrame(rates.collect(), rates.schema)  # one row per column, so that the tables are read once
    previous = pol.latest_policy(policy).join(rates.select("table_name").distinct(), "table_name", "left_semi")
    rows = pol.rescore(rates, previous, user, stamp)
    store = LakeStore(spark, root or work_root(spark, "lake"))
    if root is None:
        store.seed_control("pii_policy", policy)
    store.write_control("pii_policy", rows)
    return store.read_control("pii_policy").filter(
        (F.col("update_time_stamp") == stamp) & F.col("table_name").isin(sorted(changed)))


def apply_review_decisions(spark: SparkSession, data_dir: str, root: str | None = None,
                           user: str | None = None, stamp: int | None = None) -> DataFrame:
    """Apply reviewers' decisions and append one policy version per affected table.

    Rejected decisions are written with their reason to <root>/control/rejected_decisions.
    """
    user = user or load_user(spark)
    stamp = stamp if stamp is not None else load_stamp(spark)
    store = LakeStore(spark, root or work_root(spark, "lake"))
    store.seed_control("pii_policy", _policy(spark, data_dir))
    rows, rejected = pol.apply_decisions(store.read_control("pii_policy"),
                                         read_table(spark, data_dir, "review_decisions"), user, stamp)
    # control rows are small: materialise them so the write does not re-read its target
    rows = spark.createDataFrame(rows.collect(), pol.POLICY_SCHEMA)
    rejected.write.mode("overwrite").parquet(f"{store.root}/control/rejected_decisions/{stamp}")
    store.write_control("pii_policy", rows)
    touched = rows.select("table_name").distinct()
    return (store.read_control("pii_policy").filter(F.col("update_time_stamp") == stamp)
            .join(touched, "table_name", "left_semi"))


# profiling jobs --------------------------------------------------------------------

def _patients(spark, data_dir):
    return spread(read_table(spark, data_dir, "patient_information"))


def column_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_stats(_patients(spark, data_dir), rates=False).select(
        "column_name", "number_of_rows", "missing_count", "percent_missing")


def column_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_counts(_patients(spark, data_dir))


def column_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_stats(_patients(spark, data_dir), rates=False).select(
        "column_name", "minimum_value", "maximum_value")


def column_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_stats(_patients(spark, data_dir), rates=False).select(
        "column_name", "minimum_length", "average_length", "maximum_length")


def column_profile(spark: SparkSession, data_dir: str, root: str | None = None,
                   table: str = "Patient_Information", user: str | None = None,
                   stamp: int | None = None, guard: bool = False) -> DataFrame:
    """Profile every column of the patient table and append it to the profile history.

    With `guard`, the min and max of columns that the latest policy flags, of tables
    awaiting review, and of columns without a policy row are left NULL.
    """
    user = user or load_user(spark)
    stamp = stamp if stamp is not None else load_stamp(spark)
    data = _patients(spark, data_dir)
    rows = profiling.audited_profile(data, table, user, stamp)
    if guard:
        rows = profiling.hide_ranges(rows, hidden_columns(_policy(spark, data_dir), table,
                                                          spark.createDataFrame([(c,) for c in data.columns],
                                                                                "column_name string")))
    store = LakeStore(spark, root or work_root(spark, "lake"))
    store.write_control("column_profile", rows)
    return store.read_control("column_profile").filter(
        (F.col("table_name") == table) & (F.col("update_time_stamp") == stamp))


def hidden_columns(policy: DataFrame, table: str, columns: DataFrame) -> DataFrame:
    """Columns whose values must not be copied into a profile: flagged in the latest
    policy, of a table awaiting review, or without a policy row."""
    latest = pol.latest_policy(policy.filter(F.col("table_name") == table))
    # one table's latest policy rows: a handful of control rows
    rows = latest.groupBy("column_name").agg(F.bool_or("pii_flag").alias("flag"),
                                             F.bool_or("review_flag").alias("review")).collect()
    flags = {r.column_name: r.flag for r in rows}
    if not rows or any(r.review for r in rows):
        return columns.select("column_name")
    keep = [c for c, flagged in flags.items() if not flagged]
    return columns.filter(~F.col("column_name").isin(keep)).select("column_name")


def profile_with_pii_guard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return column_profile(spark, data_dir, root=root, guard=True)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-pass profile of the largest table with approximate distinct counts."""
    return profiling.approx_profile(spread(read_table(spark, data_dir, "bike_status")))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profiling.length_quantiles(read_table(spark, data_dir, f), f)
             for f in ("patient_notes", "patient_information")]
    return parts[0].unionByName(parts[1])


def distinct_across_loads(store: LakeStore, table: str, loads: DataFrame, user: str) -> DataFrame:
    """Add loads of a table, told apart by the column `stamp`, and give each column's distinct values up to each load.

    Only a small sketch of each load's columns is stored and read again; a load that comes twice replaces its own.
    """
    store.write_control("value_sketches", distinct.sketch_loads(loads, "stamp").select(
        F.lit(table).alias("table_name"), "column_name", "load_rows", "has_null", "sketch",
        F.lit(user).alias("update_user_name"), F.col("stamp").alias("update_time_stamp")))
    return distinct.running_totals(store.read_control("value_sketches", table), ["table_name"], "update_time_stamp")


def find_renamed_columns(store: LakeStore, table: str, earlier: DataFrame, later: DataFrame, policy: DataFrame) -> DataFrame:
    """The likely new name of each flagged column that a table's later load lacks; also stored in its review queue.

    The queue, <root>/review_queue, gains the column likely_renamed.
    """
    flagged = [r.column_name for r in pol.policy_lookup(policy).filter(F.col("table_name") == table).collect()]
    found = store.write_plain("renamed_columns", renames.renamed_columns(earlier, later, flagged))
    seen = registry.snapshot(store.spark, later, table).withColumns({
        "update_user_name": F.lit(None).cast("string"), "update_time_stamp": F.lit(load_stamp(store.spark)).cast("bigint")})
    store.write_plain("review_queue", renames.name_in_queue(pol.review_queue(seen, policy), table, found))
    return found


def learn_pii_column_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which columns hold personal data from reviewers' flag decisions.

    Features: character trigrams of the column name (hashed) and the six detector
    rates of the column's latest policy row; label: the reviewers' latest non-NULL
    pii_flag for the column. A logistic regression (Spark ML) is fitted on decided
    columns and scores every column of the latest registered versions that no
    reviewer has decided. Output: table_name, column_name, pii_probability,
    predicted_pii.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    decisions = read_table(spark, data_dir, "review_decisions").distinct().filter(
        F.col("column_name").isNotNull() & F.col("pii_flag").isNotNull())
    labels = decisions.groupBy("table_name", "column_name").agg(
        F.max_by("pii_flag", F.struct("decided_at", "decision_id")).cast("double").alias("label"))
    policy = pol.latest_policy(_policy(spark, data_dir)).groupBy("table_name", "column_name").agg(
        *[F.max(F.coalesce(c, F.lit(0.0))).alias(c) for c in scoring.RATE_COLUMNS])
    columns = registry.latest_registered(_registry(spark, data_dir)).select("table_name", "column_name") \
        .distinct().unionByName(labels.select("table_name", "column_name")).distinct()
    feats = (columns.join(policy, ["table_name", "column_name"], "left").na.fill(0.0, scoring.RATE_COLUMNS)
             .withColumn("chars", F.split(F.lower(F.concat(F.lit("^"), "column_name", F.lit("$"))), "")))
    data = feats.join(labels, ["table_name", "column_name"], "left")
    model = Pipeline(stages=[
        NGram(n=3, inputCol="chars", outputCol="grams"),
        HashingTF(inputCol="grams", outputCol="name_tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=["name_tf", *scoring.RATE_COLUMNS], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    train = data.filter(F.col("label").isNotNull())
    if train.select("label").distinct().count() < 2:
        return data.filter(F.col("label").isNull()).select(
            "table_name", "column_name", F.lit(None).cast("double").alias("pii_probability"),
            F.lit(None).cast("boolean").alias("predicted_pii"))
    fitted = model.fit(train)
    scored = fitted.transform(data.filter(F.col("label").isNull()))
    return scored.select("table_name", "column_name",
                         vector_to_array("probability")[1].alias("pii_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_pii"))


# Reference SQL (DuckDB dialect) for the control-table queries, over views named like
# the tables. Each states what the query returns, for tests.
LATEST_REGISTERED_SCHEMA_SQL = """
SELECT DISTINCT r.table_name, r.column_number, r.column_name, r.data_type, r.update_time_stamp
FROM schema_registry r
JOIN (SELECT table_name, max(update_time_stamp) AS s FROM schema_registry GROUP BY table_name) m
  ON r.table_name = m.table_name AND r.update_time_stamp = m.s
"""

LATEST_POLICY_LOOKUP_SQL = """
WITH latest AS (
  SELECT p.* FROM pii_policy p
  JOIN (SELECT table_name, max(update_time_stamp) AS s FROM pii_policy GROUP BY table_name) m
    ON p.table_name = m.table_name AND p.update_time_stamp = m.s)
SELECT table_name, column_name, min(lower(trim(encryption_type))) AS encryption_type
FROM latest WHERE pii_flag GROUP BY table_name, column_name
"""

UNPOLICED_COLUMNS_SQL = """
WITH reg AS (
  SELECT r.* FROM schema_registry r
  JOIN (SELECT table_name, max(update_time_stamp) AS s FROM schema_registry GROUP BY table_name) m
    ON r.table_name = m.table_name AND r.update_time_stamp = m.s),
pol AS (
  SELECT p.* FROM pii_policy p
  JOIN (SELECT table_name, max(update_time_stamp) AS s FROM pii_policy GROUP BY table_name) m
    ON p.table_name = m.table_name AND p.update_time_stamp = m.s)
SELECT table_name, column_name, CAST(min(column_number) AS INTEGER) AS column_number
FROM reg
WHERE NOT EXISTS (SELECT 1 FROM pol WHERE pol.table_name = reg.table_name
                  AND pol.column_name = reg.column_name)
GROUP BY table_name, column_name
"""

RESUME_CANDIDATES_SQL = """
WITH v AS (SELECT table_name, update_time_stamp, count(DISTINCT column_number) AS column_count
           FROM schema_registry GROUP BY table_name, update_time_stamp),
latest AS (SELECT table_name, max(update_time_stamp) AS s FROM schema_registry GROUP BY table_name)
SELECT v.table_name, v.update_time_stamp, CAST(v.column_count AS INTEGER) AS column_count,
       CASE WHEN v.update_time_stamp = latest.s THEN 'rescore' ELSE 'skip' END AS action
FROM v JOIN latest USING (table_name)
WHERE NOT EXISTS (SELECT 1 FROM pii_policy p WHERE p.table_name = v.table_name
                  AND p.update_time_stamp = v.update_time_stamp)
"""
