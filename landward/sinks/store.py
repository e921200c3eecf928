"""Lake storage: control tables, zones and the raw archive, all Parquet under one root.

Layout under a root folder:

    control/schema_registry/
    control/pii_policy/
    control/column_profile/
    control/cipher_formats/          how each load's columns were encrypted
    control/value_sketches/          small sketches of each load's distinct values
    <zone>/<table>/<stamp>/          zones: review, non_pii, masked
    archive/<table>/<stamp>/         the unmasked input of every load
    quarantine/<table>/<stamp>/      malformed input records with their file path
    <name>_records/                  many loads in one table, as text by column name

Control tables and records are only added to: each write marks its rows with the time it
began, and of the rows of one table and stamp those of the last write count. So replaying a
load replaces its rows, and the number of files follows the data, not the tables and stamps.
A missing control folder reads as an empty table.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from landward.operators.masking import Format
from landward.operators.policy import POLICY_SCHEMA
from landward.operators.registry import REGISTRY_SCHEMA
from landward.sinks.folders import stored_folders
from landward.sources.layouts import source_file

PROFILE_SCHEMA = ("table_name string, column_name string, data_type string, number_of_rows bigint, "
                  "number_of_unique_values bigint, percent_missing double, minimum_value string, "
                  "maximum_value string, minimum_length int, average_length double, "
                  "maximum_length int, update_user_name string, update_time_stamp bigint")

FORMAT_SCHEMA = ("table_name string, column_name string, format string, alphabet string, "
                 "update_user_name string, update_time_stamp bigint")

#: The format of a column that was encrypted once and is readable again.
READABLE = "readable"

SKETCH_SCHEMA = ("table_name string, column_name string, load_rows bigint, has_null boolean, sketch binary, "
                 "update_user_name string, update_time_stamp bigint")

#: When the write began that a row came with.
WRITTEN = "written"

RECORD_SCHEMA = "record map<string,string>, table_name string, stamp bigint"

CONTROL_SCHEMAS = {
    "schema_registry": REGISTRY_SCHEMA,
    "pii_policy": POLICY_SCHEMA,
    "column_profile": PROFILE_SCHEMA,
    "cipher_formats": FORMAT_SCHEMA,
    "value_sketches": SKETCH_SCHEMA,
}
ZONES = ("review", "non_pii", "masked")
AUDIT_ZONE = ("user_name", "time_stamp")
AUDIT_CONTROL = ("update_user_name", "update_time_stamp")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _now() -> Column:
    """The mark of one write, greater than those of all writes before it."""
    return F.lit(time.time_ns()).alias(WRITTEN)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def check_audit_names(df: DataFrame, audit: tuple[str, ...]) -> None:
    """Refuse input columns that an audit column would silently replace (any case)."""
    clash = [c for c in df.columns if c.lower() in {a.lower() for a in audit}]
    if clash:
        raise ValueError(f"input columns collide with audit columns: {clash}")


class LakeStore:
    """Reads and writes the control tables, zones and archive under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = False  # whether the session's SQL views show this store

    # control tables -------------------------------------------------------------
    def control_path(self, name: str) -> str:
        return f"{self.root}/control/{name}"

    def read_control(self, name: str, table: str | None = None) -> DataFrame:
        """A control table, or only the versions of one landed table."""
        schema = _schema(self.spark, CONTROL_SCHEMAS[name])
        path = self.control_path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{CONTROL_SCHEMAS[name]}, {WRITTEN} bigint").parquet(path)
        if table is not None:
            rows = rows.filter(F.col("table_name") == table)
        last = F.max(WRITTEN).over(Window.partitionBy("table_name", "update_time_stamp"))
        return rows.withColumn("last", last).filter(F.col(WRITTEN) == F.col("last")).select(*schema.names)

    def write_control(self, name: str, rows: DataFrame) -> None:
        """Append a control version, replacing any rows of the same (table, stamp)."""
        schema = _schema(self.spark, CONTROL_SCHEMAS[name])
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], _now())
        out.repartition("table_name", "update_time_stamp").write.mode("append").parquet(self.control_path(name))
        self.refresh_sql_tables()

    def seed_control(self, name: str, rows: DataFrame) -> None:
        """Load an existing control table (for example one kept elsewhere) into this store."""
        self.write_control(name, rows)

    def publish_sql_tables(self) -> None:
        """Define the three control tables as SQL views over their folders."""
        for name in CONTROL_SCHEMAS:
            self.read_control(name).createOrReplaceTempView(name)
        self.published = True

    def refresh_sql_tables(self) -> None:
        """Show the latest rows, if this is the store that the session's views show."""
        if self.published:
            self.publish_sql_tables()

    def cipher_formats(self, table: str | None = None) -> DataFrame:
        """(table_name, stamp, column_name, format, alphabet) of each encrypted column of each load."""
        return self.read_control("cipher_formats", table).filter(F.col("format") != READABLE).select(
            "table_name", F.col("update_time_stamp").alias("stamp"), "column_name", "format", "alphabet")

    def write_formats(self, table: str, stamp: int, user: str, formats: dict[str, Format]) -> None:
        """Keep how a load's columns were encrypted, so that it can be decrypted without archive or policy."""
        rows = [(table, column, fmt.name, fmt.alphabet, user, stamp) for column, fmt in formats.items()]
        if rows:
            self.write_control("cipher_formats", self.spark.createDataFrame(rows, FORMAT_SCHEMA))

    def read_formats(self, table: str, stamp: int) -> dict[str, Format]:
        """The formats that `write_formats` kept for one load; none if it has no encrypted columns."""
        rows = self.cipher_formats(table).filter(F.col("stamp") == stamp).collect()
        return {row.column_name: Format(row.format, row.alphabet) for row in rows}

    # records of many loads ------------------------------------------------------
    def write_records(self, name: str, records: DataFrame) -> DataFrame:
        """Store records (record, table_name, stamp) of many loads by one write; loads not among them stay."""
        records.select("record", "table_name", F.col("stamp").cast("bigint"), _now()).write.mode("append").parquet(
            f"{self.root}/{name}")
        return self.read_records(name)

    def read_records(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not self.exists(path):
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        rows = self.spark.read.schema(f"{RECORD_SCHEMA}, {WRITTEN} bigint").parquet(path)
        last = rows.groupBy("table_name", "stamp").agg(F.max(WRITTEN).alias(WRITTEN))  # one row per load
        return rows.join(F.broadcast(last), ["table_name", "stamp", WRITTEN], "left_semi").select("record", "table_name", "stamp")

    def write_plain(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a small table under the root, replacing it, and read it back."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}")

    def read_plain(self, name: str, schema: str) -> DataFrame:
        """A small table that `write_plain` stored; no rows if it never did."""
        path = f"{self.root}/{name}"
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # zones and archive ----------------------------------------------------------
    def zone_path(self, zone: str, table: str, stamp: int) -> str:
        return f"{self.root}/{zone}/{table}/{stamp}"

    def write_zone(self, df: DataFrame, zone: str, table: str, user: str, stamp: int) -> str:
        """Overwrite <zone>/<table>/<stamp> with the rows plus user_name and time_stamp."""
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}; zones are {ZONES}")
        check_audit_names(df, AUDIT_ZONE)
        path = self.zone_path(zone, table, stamp)
        rows = df.withColumns({"user_name": F.lit(user), "time_stamp": F.lit(stamp).cast("bigint")})
        rows.write.mode("overwrite").parquet(path)
        for other in ZONES:  # a load has rows in one zone only
            if other != zone:
                self._clear(self.zone_path(other, table, stamp), rows.schema)
        return path

    def _clear(self, path: str, schema: StructType) -> None:
        if self.exists(path):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def clear_load(self, table: str, stamp: int) -> None:
        """Leave no rows of a finished load in the archive or any zone; its columns stay."""
        for zone in (*ZONES, "archive"):
            path = self.zone_path(zone, table, stamp)
            if self.exists(f"{path}/_SUCCESS"):
                self._clear(path, self.spark.read.parquet(path).schema)

    def clear_stored(self, zone: str, loads: DataFrame) -> None:
        """Leave no rows of those `loads` (table_name, stamp) that a zone, the archive or quarantine holds already."""
        if not self.exists(f"{self.root}/{zone}"):
            return
        folders = loads.select(F.concat_ws("/", F.lit(zone), "table_name", "stamp").alias("folder")).distinct()
        paths = [f"{self.root}/{row.folder}" for row in stored_folders(folders, self.root).collect()]
        with cf.ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda path: self._clear(path, self.spark.read.parquet(path).schema), paths))

    def replace_zone(self, rows: DataFrame, zone: str, table: str, stamp: int) -> None:
        """Overwrite a load of a zone with rows that are read from it. The copy made on the way is deleted."""
        copy = f"{self.root}/replaced/{uuid.uuid4().hex}"
        rows.write.parquet(copy)
        self.spark.read.schema(rows.schema).parquet(copy).write.mode("overwrite").parquet(self.zone_path(zone, table, stamp))
        delete_path(self.spark, copy)

    def write_archive(self, df: DataFrame, table: str, stamp: int) -> str:
        path = self.zone_path("archive", table, stamp)
        df.write.mode("overwrite").parquet(path)
        return path

    def read_zone(self, zone: str, table: str, stamp: int) -> DataFrame:
        return self.spark.read.parquet(self.zone_path(zone, table, stamp))

    def _loads(self, zone: str, schema: str) -> DataFrame:
        """Rows under all loads of a zone, archive or quarantine, with table_name and stamp, by one scan."""
        path = f"{self.root}/{zone}"
        if not self.exists(path):
            return self.spark.createDataFrame([], f"{schema}, table_name string, stamp bigint")
        rows = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        place = rf"/{zone}/([^/]+)/([0-9]+)/[^/]+$"
        return rows.select("*", F.regexp_extract(source_file(), place, 1).alias("table_name"),
                           F.regexp_extract(source_file(), place, 2).cast("bigint").alias("stamp"))

    def stored_rows(self, zone: str) -> DataFrame:
        """(table_name, stamp, rows) of all loads in a zone or the archive that hold rows."""
        return self._loads(zone, "no_column int").groupBy("table_name", "stamp").agg(F.count("*").alias("rows"))

    def quarantined(self) -> DataFrame:
        """All malformed records: record, path, table_name and stamp."""
        return self._loads("quarantine", "record string, path string")

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)


def write_audited(df: DataFrame, path: str, mode: str, user: str, stamp: int) -> None:
    """Write `df` with update_user_name and update_time_stamp added, in the given save mode."""
    check_audit_names(df, AUDIT_CONTROL)
    (df.withColumns({"update_user_name": F.lit(user), "update_time_stamp": F.lit(stamp).cast("bigint")})
     .write.mode(mode).parquet(path))
