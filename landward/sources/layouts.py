"""Column names, types and row counts of many landed files at once.

All files of one format are read by one scan, however different their columns are: each
line carries the file it came from, and what a file's columns look like is aggregated from
its lines. Files are given as rows (file_id, location).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CORRUPT = "_corrupt_record"
#: Files read by one scan. What is known of them, and their header lines, goes to all tasks, so that
#: no line of text moves between tasks; more files are read by several scans.
FILES_AT_ONCE = 5000
LAYOUT = "file_id bigint, column_names array<string>, column_types array<string>, row_count bigint"
#: How a column's type in JSON text is named by Spark's reader: (type of the parsed values, reader's type).
JSON_TYPES = [(r"DECIMAL\([0-9]+,[0-9]+\)", "double"), ("VOID|VARIANT", "string"), ("OBJECT<", "struct<"), ("ARRAY<", "array<"),
              ("BIGINT", "bigint"), ("STRING", "string"), ("BOOLEAN", "boolean"), ("DOUBLE", "double")]


def _uri(path: Column) -> Column:
    return F.regexp_replace(path, "^file:/+", "file:/")


def source_file() -> Column:
    """The path of the file that a row was read from, as it is named in its folder."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def as_paths(locations: list[str]) -> list[str]:
    """Locations as Spark's readers take them: without patterns."""
    return [re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", location) for location in locations]


def with_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """rows, which have the column uri of `source_uri`, with the columns of their file in its place."""
    spark = files.sparkSession
    default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration()).toString()
    whole = F.when(F.col("location").rlike("^[A-Za-z][A-Za-z0-9+.-]*:/"), F.col("location")).otherwise(
        F.concat(F.lit(default.rstrip("/")), "location"))
    return rows.join(F.broadcast(files.withColumn("uri", _uri(whole))), "uri").drop("uri")


def source_uri() -> Column:
    """The file that a row was read from, in the one form that `with_files` compares."""
    return _uri(source_file()).alias("uri")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Scans planned inside list their files by a few tasks; by default Spark starts a task for each path."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def small_splits(spark: SparkSession, most: int = 16 << 20) -> Iterator[None]:
    """Jobs run inside read at most so many bytes of files in a task, for tables that grow a lot when they are unpacked."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(setting, str(min(size, most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def in_groups(files: DataFrame, read: Callable[[DataFrame, list[str]], tuple[DataFrame, ...]]) -> tuple[DataFrame, ...]:
    """The tables that `read` makes of files and their locations, for FILES_AT_ONCE files at a time."""
    places = sorted(row.location for row in files.select("location").distinct().collect())
    groups = [places[n:n + FILES_AT_ONCE] for n in range(0, len(places), FILES_AT_ONCE)] or [[]]
    with few_listing_tasks(files.sparkSession):
        made = [read(files.filter(F.col("location").between(group[0], group[-1])) if len(groups) > 1 else files, group)
                for group in groups]
    return tuple(reduce(DataFrame.unionByName, tables) for tables in zip(*made, strict=True))


def _text_lines(files: DataFrame, places: list[str]) -> DataFrame:
    if not places:
        return files.selectExpr("*", "'' value", "0L block", "0L at").limit(0)
    lines = files.sparkSession.read.text(as_paths(places)).select(
        "value", source_uri(), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    return with_files(lines, files)


def text_lines(files: DataFrame) -> DataFrame:
    """Every line of all files: the files' columns, value, and its place (block, at), which orders a file's lines."""
    return in_groups(files, lambda some, places: (_text_lines(some, places),))[0]


def line_numbers(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """rows of `text_lines` with `line`, each one's number in its file from 1, also in files read in several blocks."""
    blocks = lines.groupBy("file_id", "block").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    earlier = blocks.select("file_id", F.col("block").alias("other"), F.col("size").alias("lines"))
    before = (blocks.join(earlier, "file_id").groupBy("file_id", "block", "first")
              .agg(F.sum(F.when(F.col("other") < F.col("block"), F.col("lines")).otherwise(0)).alias("before")))
    return (rows.join(before, ["file_id", "block"])
            .withColumn("line", F.col("at") - F.col("first") + F.col("before") + 1).drop("first", "before"))


def csv_width(line: Column) -> Column:
    """How many fields a CSV line has: commas inside quotes don't count."""
    return F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*+"', ""), "[^,]++", "")) + 1


def csv_fields(line: str, width: str, widths: list[int]) -> Column:
    """struct(fields, whole) of a CSV line that should have `width` fields, one of `widths`.

    A line with another number of fields isn't whole; it keeps those that there is room for.
    """
    def parse(count: int) -> Column:
        names = [f"c{n}" for n in range(count)]
        record = F.from_csv(F.col(line), ", ".join(f"{name} string" for name in [*names, CORRUPT]),
                            {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
        # Inside transform the line is parsed once, not once per field.
        return F.transform(F.array(record), lambda r: F.struct(
            F.array(*[r[name] for name in names]).alias("fields"), r[CORRUPT].isNull().alias("whole")))[0]

    parsed = F.lit(None).cast("struct<fields:array<string>,whole:boolean>")
    for count in widths:
        parsed = F.when(F.col(width) == count, parse(count)).otherwise(parsed)
    return parsed


def csv_records(files: DataFrame, width: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, headers, lines) of CSV files with a header line.

    `records` has the parsed data lines without blank ones: the files' columns, value, place,
    fields, whole. Lines should have as many fields as their header, or as the column `width`
    of files says. `headers` has file_id and names; an unnamed column is called by its place.
    """
    return in_groups(files, lambda some, places: _csv_records(some, places, width))


def _csv_records(files: DataFrame, places: list[str], width: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines = _text_lines(files, places)
    full = lines.filter(F.trim("value") != "")
    place = F.struct("block", "at")
    first = full.groupBy("file_id").agg(F.min_by("value", place).alias("header"), F.min(place).alias("first"))
    first = first.withColumn("columns", csv_width(F.col("header")))
    header_widths = [row.columns for row in first.select("columns").distinct().collect()]
    names = F.col("raw.fields")
    same = F.transform(names, lambda name: F.size(F.filter(names, lambda other: F.lower(other) == F.lower(name))) > 1)
    headers = first.withColumn("raw", csv_fields("header", "columns", header_widths)).select(
        "file_id", F.transform(names, lambda name, n: F.when(F.coalesce(name, F.lit("")) == "", F.concat(F.lit("_c"), n))
                               .when(same[n], F.concat(name, n)).otherwise(name)).alias("names"))
    data = full.join(F.broadcast(first.select("file_id", "first", "columns")), "file_id").filter(place != F.col("first"))
    widths = header_widths if width is None else [row[0] for row in files.select(width).distinct().collect()]
    parsed = csv_fields("value", width or "columns", widths)
    return data.withColumn("parsed", parsed).select(*lines.columns, "parsed.*"), headers, lines


def narrowest_type(value: str) -> Column:
    """Aggregate: the narrowest type that all texts in a column convert to, as Spark's CSV reader infers it."""
    text = F.col(value)
    number = text.try_cast("double").isNotNull()

    def every(test: Column) -> Column:
        return F.bool_and(F.when(text.isNotNull(), test))

    def whole(kind: str) -> Column:
        return every((text == F.trim(text)) & text.try_cast(kind).isNotNull())

    digits = F.max(F.length(F.regexp_replace(text, "^[+-]?0*", "")))
    return (F.when(whole("int"), "int").when(whole("bigint"), "bigint")
            .when(every(text.rlike("^[+-]?[0-9]{1,38}$")), F.concat(F.lit("decimal("), digits, F.lit(",0)")))
            .when(every(number), "double")
            .when(every(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull()), "date")
            .when(every(text.try_cast("timestamp").isNotNull() & ~number), "timestamp")
            .when(every(F.lower(text).isin("true", "false")), "boolean").otherwise("string"))


def _in_order(entries: Column, field: str) -> Column:
    return F.coalesce(F.sort_array(entries)[field], F.array().cast("array<string>"))


def csv_layouts(files: DataFrame) -> DataFrame:
    """LAYOUT of CSV files. Malformed lines count as rows, blank lines don't; an empty file has no columns."""
    files = files.select("file_id", "location")
    records, headers, _ = csv_records(files)
    types = (records.select("file_id", F.posexplode("fields").alias("n", "value")).groupBy("file_id", "n")
             .agg(narrowest_type("value").alias("type"), F.count("*").alias("rows"))
             .groupBy("file_id").agg(F.collect_list(F.struct("n", "type")).alias("types"), F.max("rows").alias("rows")))
    no_rows = F.transform("names", lambda _: F.lit("string"))
    return (files.join(headers, "file_id", "left").join(types, "file_id", "left").select(
        "file_id", F.coalesce("names", F.array().cast("array<string>")).alias("column_names"),
        F.coalesce(F.sort_array("types")["type"], no_rows, F.array().cast("array<string>")).alias("column_types"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count")))


def json_lines(files: DataFrame) -> DataFrame:
    """The lines of JSON files that aren't blank, with `keys`: null if the line isn't one JSON object."""
    return text_lines(files).filter(F.trim("value") != "").withColumn("keys", F.json_object_keys("value"))


def json_layouts(files: DataFrame) -> DataFrame:
    """LAYOUT of JSON-lines files, with corrupt_count, the lines that aren't records. Columns are sorted by name."""
    files = files.select("file_id", "location")
    lines = json_lines(files)
    counts = lines.groupBy("file_id").agg(F.count("keys").alias("rows"), F.count_if(F.col("keys").isNull()).alias("bad"))
    cells = lines.filter("keys is not null").select(
        "file_id", F.explode(F.from_json("value", "map<string,variant>")).alias("name", "cell"))
    kind = F.schema_of_variant_agg("cell")
    for found, named in JSON_TYPES:
        kind = F.regexp_replace(kind, found, named)
    columns = (cells.groupBy("file_id", "name").agg(F.replace(kind, F.lit(": "), F.lit(":")).alias("type"))
               .groupBy("file_id").agg(F.collect_list(F.struct("name", "type")).alias("columns")))
    return files.join(counts, "file_id", "left").join(columns, "file_id", "left").select(
        "file_id", _in_order(F.col("columns"), "name").alias("column_names"),
        _in_order(F.col("columns"), "type").alias("column_types"), F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.coalesce("bad", F.lit(0)).alias("corrupt_count"))


#: Unsigned Parquet integers, and the type that Spark reads them as.
UNSIGNED = {pa.uint8(): "smallint", pa.uint16(): "int", pa.uint32(): "bigint", pa.uint64(): "decimal(20,0)"}


def _first_part(store: FileSystem, path: str) -> str:
    """The file itself or, for a folder, its first one that holds rows for readers."""
    if store.get_file_info(path).type != FileType.Directory:
        return path
    return min(info.path for info in store.get_file_info(FileSelector(path)) if info.base_name.endswith(".parquet"))


def not_gzip(files: DataFrame) -> DataFrame:
    """file_id of files that are named as compressed text but aren't."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = []
            for file_id, location in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                store, path = FileSystem.from_uri(re.sub("^file:/+", "/", location))
                with store.open_input_file(path) as file:
                    if file.read(2) != b"\x1f\x8b":
                        bad.append(file_id)
            yield pa.RecordBatch.from_arrays([pa.array(bad, pa.int64())], names=["file_id"])

    named = files.filter("reader <> 'parquet'").filter(F.col("location").endswith(".gz"))
    return named.select("file_id", "location").mapInArrow(check, "file_id bigint")


def parquet_layouts(files: DataFrame) -> DataFrame:
    """LAYOUT of Parquet files or folders from a footer alone; all null but file_id if a file can't be read."""
    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file_id, location in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                store, path = FileSystem.from_uri(re.sub("^file:/+", "/", location))
                try:
                    with store.open_input_file(_first_part(store, path)) as file:
                        footer = pq.read_metadata(file)
                except pa.ArrowInvalid:  # not Parquet
                    rows.append((file_id, None, None, None))
                    continue
                schema = footer.schema.to_arrow_schema()
                legacy = {footer.schema.column(n).path for n in range(len(footer.schema))
                          if footer.schema.column(n).physical_type == "INT96"}
                types = ["timestamp" if field.name in legacy else
                         UNSIGNED.get(field.type) or from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
                         for field in schema]
                rows.append((file_id, schema.names, types, footer.num_rows))
            kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["file_id", "column_names", "column_types", "row_count"])

    return files.select("file_id", "location").mapInArrow(footers, LAYOUT)
