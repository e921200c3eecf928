"""Landing jobs: the manifest, readers, document text, sinks and batch ingest.

Jobs that read landed files take a *manifest*: one row per file with file_id, path,
modification_time, uploaded_by and `location` (where Spark can read the file), plus
the columns of `classify`. `manifest_from_folder` builds one from a landing folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landward.functions.patterns import RATE_KINDS
from landward.operators import policy as pol
from landward.operators import registry
from landward.operators.columns import column_stats
from landward.operators.matches import match_counts
from landward.plans import batch
from landward.plans.ingest import SUMMARY_SCHEMA, LoadResult, ingest
from landward.session import load_stamp, load_user, read_table, work_root
from landward.sinks.store import AUDIT_ZONE, CONTROL_SCHEMAS, ZONES, LakeStore, write_audited
from landward.sources import documents, layouts
from landward.sources.landing import classify, is_document, list_folder
from landward.sources.typed import typed_groups

BATCH_SCHEMA = ("file_id bigint, table_name string, stamp bigint, file_type string, status string, "
                "row_count bigint, schema_verdict string, route string, masked_columns array<string>")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def classify_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table name, file type, kind and reader of every landed file."""
    return classify(_listing(spark, data_dir).select("file_id", "path"))


def manifest_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of the files under a landing folder (read in place)."""
    listing = list_folder(spark, folder)
    return (classify(listing).join(listing.select("file_id", "modification_time"), "file_id")
            .withColumn("location", F.col("path")).withColumn("uploaded_by", F.lit(None).cast("string")))


def document_text(spark: SparkSession, listing: DataFrame, out: str) -> DataFrame:
    """Extract the text of every document in a listing with content; write and return it."""
    files = listing.filter(is_document(F.col("path")))
    documents.extract_text(files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def extract_document_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """file_id, path, status, text for every landed document; written as a text table."""
    out = out or f"{work_root(spark, 'lake')}/document_text"
    return document_text(spark, _listing(spark, data_dir), out)


def scan_documents_for_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector match counts in the text of every readable document."""
    texts = extract_document_text(spark, data_dir).filter(F.col("status") == "ok")
    flat = texts.select("file_id", documents.normalise_space(F.col("text")).alias("text"))
    counts = match_counts(flat, "file_id", "text")
    return counts.select("file_id", *[f"{k}_count" for k in RATE_KINDS],
                         F.greatest(*[F.col(f"{k}_count") > 0 for k in RATE_KINDS]).alias("has_pii"))


def read_csv_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Header names, inferred types and data-line count of every CSV file."""
    return layouts.csv_layouts(manifest.filter(F.col("reader") == "csv"))


def read_parquet_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Column names, types and row count of every Parquet file, from its footer."""
    return layouts.parquet_layouts(manifest.filter(F.col("reader") == "parquet"))


def read_json_files(spark: SparkSession, manifest: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Sorted keys, record count and malformed-line count of every JSON-lines file.

    With `quarantine`, the malformed lines are written there as file_id, path and record.
    """
    files = manifest.filter(F.col("reader") == "json").select("file_id", "path", "location")
    if quarantine:
        bad = layouts.json_lines(files).filter("keys is null")
        bad.select("file_id", "path", F.col("value").alias("record")).write.mode("overwrite").parquet(quarantine)
    return layouts.json_layouts(files).drop("column_types")


def registered_layouts(registry_df: DataFrame) -> DataFrame:
    """(table_name, names, types) of each latest registered version; ties: lowest type per position."""
    column = F.struct("column_number", "e.column_name", "e.data_type")
    return (registry.latest_registered(registry_df).groupBy("table_name", "column_number")
            .agg(F.min(F.struct("data_type", "column_name")).alias("e"))
            .groupBy("table_name").agg(F.sort_array(F.collect_list(column)).alias("columns"))
            .select("table_name", F.col("columns.column_name").alias("names"), F.col("columns.data_type").alias("types")))


def read_csv_with_registry(spark: SparkSession, manifest: DataFrame, registry_df: DataFrame,
                           quarantine: str) -> DataFrame:
    """Read CSV files with their table's latest registered schema; count rows that do not fit.

    A row fits if it has as many fields as the schema and each field that isn't empty converts
    to its type; nested types are read as JSON text. The others are written to `quarantine` as
    file_id, path, line (its number in the file) and record.
    """
    files = (manifest.filter(F.col("reader") == "csv").select("file_id", "path", "location", "table_name")
             .join(registered_layouts(registry_df), "table_name").withColumn("width", F.size("types")))
    kinds = [row.kind for row in files.select(F.explode("types").alias("kind")).distinct().collect()]

    def fits(value: Column, kind: Column) -> Column:
        test = F.lit(True)
        for name in kinds:
            if name.startswith(("array", "map", "struct")):
                test = F.when(kind == name, F.try_parse_json(value).isNotNull()).otherwise(test)
            elif name != "string":
                test = F.when(kind == name, value.try_cast(name).isNotNull()).otherwise(test)
        return F.coalesce(value == "", F.lit(True)) | test

    records, _, lines = layouts.csv_records(files, "width")
    records = records.withColumn("bad", ~F.col("whole") | ~F.forall(F.zip_with("fields", "types", fits), lambda ok: ok))
    bad = layouts.line_numbers(records.filter("bad"), lines)
    bad.select("file_id", "path", "line", F.col("value").alias("record")).write.mode("overwrite").parquet(quarantine)
    counts = records.groupBy("file_id").agg(F.count("*").alias("rows"), F.count_if("bad").alias("bad"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "table_name", F.coalesce("rows", F.lit(0)).alias("row_count"), F.coalesce("bad", F.lit(0)).alias("bad_rows"))


def drift_report(spark: SparkSession, manifest: DataFrame, registry_df: DataFrame) -> DataFrame:
    """One verdict per table file against its table's latest registered schema.

    The verdict is null for a Parquet file that cannot be read.
    """
    found = (read_csv_files(spark, manifest).unionByName(read_parquet_files(spark, manifest))
             .unionByName(layouts.json_layouts(manifest.filter(F.col("reader") == "json")).drop("corrupt_count")))
    names, types = F.col("column_names") != F.col("names"), F.col("column_types") != F.col("types")
    known = F.col("names").isNotNull()
    return (manifest.select("file_id", "table_name").join(found, "file_id")
            .join(registered_layouts(registry_df), "table_name", "left").select(
                "file_id", "table_name", F.when(F.col("column_names").isNotNull(), ~known | names).alias("names_differ"),
                F.when(F.col("column_names").isNull(), None).when(~known, "new").when(names | types, "changed")
                .otherwise("unchanged").alias("verdict")))


def ingest_batch(spark: SparkSession, store: LakeStore, manifest: DataFrame, key: bytes, tweak: bytes,
                 user: str | None = None, done: DataFrame | None = None, decided: str | None = None) -> DataFrame:
    """Ingest every table file; one row per file, in arrival order (modification_time, then file_id).

    The results are those of loading one file after the other: each load sees the control rows of
    the loads of its table before it. All files are taken in by one set of jobs. A file whose bytes
    cannot be read as its format is reported as failed and writes nothing; any other error ends
    the batch. `done` (file_id) names files to skip. With `decided`, a folder of this batch's own, a
    batch that was stopped can be run again.
    """
    files = manifest.filter(F.col("kind") == "table")
    if done is not None:
        files = files.join(done, "file_id", "left_anti")
    if files.isEmpty():
        return spark.createDataFrame([], BATCH_SCHEMA)
    owner = F.coalesce(F.lit(user), F.nullif("uploaded_by", F.lit("")), F.lit(load_user(spark)))
    loads = batch.ingest_files(store, files, key, tweak, owner, F.date_format("modification_time", "yyMMddHHmm").cast("bigint"), decided)
    return loads.orderBy("modification_time", "file_id").drop("modification_time")


def ingest_one(spark: SparkSession, store: LakeStore, location: str, reader: str, table: str,
               file_type: str, user: str, stamp: int, key: bytes, tweak: bytes) -> DataFrame:
    res: LoadResult = ingest(spark, store, location, reader, table, file_type, user, stamp, key, tweak)
    return spark.createDataFrame([res.row()], SUMMARY_SCHEMA)


# sinks --------------------------------------------------------------------------------

def write_audited_parquet(spark: SparkSession, data_dir: str, folder: str | None = None,
                          mode: str = "overwrite", user: str | None = None,
                          stamp: int | None = None) -> DataFrame:
    """Write the patient table with audit columns in a save mode; read it back."""
    folder = folder or f"{work_root(spark, 'lake')}/audited/patient_information"
    write_audited(read_table(spark, data_dir, "patient_information"), folder, mode,
                  user or load_user(spark), stamp if stamp is not None else load_stamp(spark))
    return spark.read.parquet(folder)


def write_zone(spark: SparkSession, data_dir: str, root: str | None = None, zone: str = "non_pii",
               table: str = "Bike_Status", user: str | None = None, stamp: int | None = None) -> DataFrame:
    """Write the station readings to root/zone/table/stamp; read it back."""
    store = LakeStore(spark, root or work_root(spark, "lake"))
    stamp = stamp if stamp is not None else load_stamp(spark)
    path = store.write_zone(read_table(spark, data_dir, "bike_status"), zone, table,
                            user or load_user(spark), stamp)
    return spark.read.parquet(path)


def archive_raw_table(spark: SparkSession, data_dir: str, root: str | None = None,
                      table: str = "Patient_Notes", stamp: int | None = None) -> DataFrame:
    """Archive the clinical notes under root/archive/table/stamp; read it back."""
    store = LakeStore(spark, root or work_root(spark, "lake"))
    stamp = stamp if stamp is not None else load_stamp(spark)
    path = store.write_archive(read_table(spark, data_dir, "patient_notes"), table, stamp)
    return spark.read.parquet(path)


def publish_control_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Seed a lake with the given control tables and expose them as SQL tables."""
    store = LakeStore(spark, root or work_root(spark, "lake"))
    store.seed_control("schema_registry", read_table(spark, data_dir, "schema_registry"))
    store.seed_control("pii_policy", read_table(spark, data_dir, "pii_policy"))
    store.publish_sql_tables()
    parts = [spark.sql(f"SELECT '{name}' AS control_table, count(*) AS row_count FROM {name}")
             for name in CONTROL_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("row_count") > 0)


def resume_interrupted_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Find loads whose schema version was registered without a policy version.

    Against a lake store (`root`), loads marked `rescore` whose archive exists are
    rescored at their own stamp; a rerun replaces that policy version.
    """
    if root is None:
        return pol.interrupted_loads(read_table(spark, data_dir, "schema_registry"),
                                     read_table(spark, data_dir, "pii_policy"))
    store = LakeStore(spark, root)
    todo = pol.interrupted_loads(store.read_control("schema_registry"), store.read_control("pii_policy"))
    result = spark.createDataFrame(todo.collect(), todo.schema)
    for r in result.filter(F.col("action") == "rescore").collect():
        archive = store.zone_path("archive", r.table_name, r.update_time_stamp)
        if not store.exists(archive):
            continue
        data = spark.read.parquet(archive)
        rates = column_stats(data, profile=False).select(F.lit(r.table_name).alias("table_name"),
                                                          "column_name", *[f"{k}_rate" for k in RATE_KINDS])
        previous = pol.latest_policy(store.read_control("pii_policy")
                                     .filter(F.col("table_name") == r.table_name))
        rows = pol.rescore(rates, previous, load_user(spark), r.update_time_stamp)
        store.write_control("pii_policy", spark.createDataFrame(rows.collect(), pol.POLICY_SCHEMA))
    return result



def leak_scan(spark: SparkSession, store: LakeStore, loads: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Columns of loads in the non_pii and masked zones that still look like personal data.

    loads: the result of `ingest_batch`. The zone's own values are scored, without audit
    columns and the columns that this load masked. Of two loads of one table at one stamp
    the later counts, as its output replaced the other's.
    """
    zones = batch.stored_loads(loads).filter(F.col("route").isin("non_pii", "masked"))
    files = batch.stored_layouts(store, zones, F.col("route"))
    left = F.array_except(F.array_except("column_names", F.array(*map(F.lit, AUDIT_ZONE))), "masked_columns").alias("left")
    texts = batch.texts_of(typed_groups(files), spark).join(F.broadcast(files.select("file_id", left)), "file_id").select(
        "file_id", F.map_filter("record", lambda name, _: F.array_contains("left", name)).alias("record"))
    highest = F.greatest(*[F.struct(F.col(f"{kind}_rate").alias("rate"), F.lit(-n).alias("n"), F.lit(kind).alias("kind"))
                           for n, kind in enumerate(RATE_KINDS)]).alias("highest")
    return batch.hit_rates(texts).select("file_id", "column_name", highest).filter(F.col("highest.rate") >= threshold).join(
        files, "file_id").select("table_name", "stamp", F.col("route").alias("zone"), "column_name",
                                 F.col("highest.rate").alias("max_rate"), F.col("highest.kind").alias("kind"))


def release_reviewed(spark: SparkSession, store: LakeStore, loads: DataFrame, key: bytes, tweak: bytes,
                     user: str) -> DataFrame:
    """Move loads that sat in review to the zone their table routes to now, from the archive.

    The review zone keeps no rows of a released load.
    """
    routes = pol.route_decision(store.read_control("schema_registry"), store.read_control("pii_policy"))
    waiting = batch.stored_loads(loads).filter("route = 'review'").drop("route", "masked_columns").join(
        routes, "table_name", "left").withColumn("route", F.coalesce("route", F.lit("review")))
    released = store.write_plain(f"released/{uuid.uuid4().hex}", waiting)
    batch.release(store, released.filter("route <> 'review'"), key, tweak, user)
    return released.select("table_name", "stamp", F.col("route").alias("new_route"))


def quality_history(profiles: DataFrame) -> DataFrame:
    """Each load's columns against the table's load before it, from the profile history.

    One row per load and column of either. `change` is first_load, vanished, added, emptied
    (no value any more), filled (the reverse) or kept. A missing rate is null for a load that
    lacks the column or has no rows.
    """
    rate = F.when(F.col("number_of_rows") > 0, F.col("percent_missing"))
    columns = profiles.select("table_name", F.col("update_time_stamp").alias("stamp"), "column_name",
                              rate.alias("missing_rate"), F.lit(True).alias("present"),
                              ((F.col("number_of_rows") > 0) & (F.col("percent_missing") < 1)).alias("has_values"))
    order = Window.partitionBy("table_name").orderBy("stamp")  # one row per load
    loads = (profiles.groupBy("table_name", F.col("update_time_stamp").alias("stamp"))
             .agg(F.max("number_of_rows").alias("row_count"))
             .withColumns({"previous_stamp": F.lag("stamp").over(order), "previous_rows": F.lag("row_count").over(order)}))
    now = loads.join(columns, ["table_name", "stamp"]).select("table_name", "stamp", "column_name", F.struct(
        "missing_rate", "present", "has_values").alias("now"))
    before = loads.join(columns.withColumnRenamed("stamp", "previous_stamp"), ["table_name", "previous_stamp"]).select(
        "table_name", "stamp", "column_name", F.struct("missing_rate", "present", "has_values").alias("before"))
    change = (F.when(F.col("previous_stamp").isNull(), "first_load").when(F.col("now").isNull(), "vanished")
              .when(F.col("before").isNull(), "added")
              .when(F.col("before.has_values") & ~F.col("now.has_values"), "emptied")
              .when(F.col("now.has_values") & ~F.col("before.has_values"), "filled").otherwise("kept"))
    return now.join(before, ["table_name", "stamp", "column_name"], "full").join(loads, ["table_name", "stamp"]).select(
        "table_name", "stamp", "column_name", "previous_stamp", "row_count", "previous_rows",
        F.col("now.missing_rate").alias("missing_rate"), F.col("before.missing_rate").alias("previous_missing_rate"),
        change.alias("change"))


def reconcile(spark: SparkSession, store: LakeStore, manifest: DataFrame, loads: DataFrame) -> DataFrame:
    """Whether every record of each landed table file is in quarantine or in the archive, and in its zone.

    loads: the result of `ingest_batch`, which only says what failed and where each load was
    routed; all counts come from the stored data. state is failed, replaced (by a later load of
    the same table and stamp), balanced or lost.
    """
    landed = (read_csv_files(spark, manifest).select("file_id", F.col("row_count").alias("landed"))
              .unionByName(read_parquet_files(spark, manifest).select("file_id", F.col("row_count").alias("landed")))
              .unionByName(read_json_files(spark, manifest).select(
                  "file_id", (F.col("row_count") + F.col("corrupt_count")).alias("landed"))))
    load = ["table_name", "stamp"]
    archived = store.stored_rows("archive").select(*load, F.col("rows").alias("archived"))
    zones = None
    for zone in ZONES:
        rows = store.stored_rows(zone).select(*load, F.lit(zone).alias("route"), F.col("rows").alias("zoned"))
        zones = rows if zones is None else zones.unionByName(rows)
    set_aside = store.quarantined().groupBy(*load, "path").agg(F.count("*").alias("set_aside"))
    files = manifest.select("file_id", "path", "modification_time")
    last = Window.partitionBy(*load).orderBy(F.desc("loaded"), F.desc("modification_time"), F.desc("file_id"))
    found = (loads.select("file_id", *load, "route", (F.col("status") == "loaded").alias("loaded")).join(files, "file_id")
             .withColumn("kept", F.row_number().over(last) == 1).join(landed, "file_id", "left")
             .join(archived, load, "left").join(zones, [*load, "route"], "left").join(set_aside, [*load, "path"], "left"))
    count = {c: F.when(F.col("loaded") & F.col("kept"), F.coalesce(c, F.lit(0))) for c in ("set_aside", "archived", "zoned")}
    whole = (F.col("landed") == count["set_aside"] + count["archived"]) & (count["zoned"] == count["archived"])
    state = (F.when(~F.col("loaded"), "failed").when(~F.col("kept"), "replaced").when(whole, "balanced").otherwise("lost"))
    return found.select(
        "file_id", *load, F.when(F.col("loaded"), F.col("landed")).alias("landed_records"),
        count["set_aside"].alias("quarantined_records"), count["archived"].alias("archived_rows"),
        count["zoned"].alias("zone_rows"), state.alias("state"))


# Reference SQL (DuckDB dialect) for the manifest, over a view named landed_files.
CLASSIFY_LANDING_MANIFEST_SQL = """
WITH f AS (SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landed_files),
g AS (SELECT *,
  CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1) ELSE file_name END AS table_name,
  CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\\.([^.]*)$', 1) ELSE file_name END AS file_type
  FROM f)
SELECT file_id, path, file_name, table_name, file_type,
  CASE WHEN lower(file_type) IN ('pdf', 'png', 'img') THEN 'document' ELSE 'table' END AS kind,
  CASE WHEN lower(file_type) IN ('pdf', 'png', 'img') THEN NULL
       WHEN lower(file_type) IN ('csv', 'parquet') THEN lower(file_type) ELSE 'json' END AS reader
FROM g
"""
