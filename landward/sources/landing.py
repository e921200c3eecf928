"""The landing folder: listing, classifying and reading landed files.

A landed file is named `<table>.<type>`; the table name is everything before the last
dot, so names may hold dots. `pdf`, `png` and `img` files are documents and go to
text extraction; every other file is a table, read as CSV or Parquet by its type and
as JSON lines otherwise (also when there is no extension). Malformed records are
kept aside with the file they came from instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DOCUMENT_TYPES = ("pdf", "png", "img")
CORRUPT = "_corrupt_record"
# A quote inside a quoted field is written twice, as in the JSON text of nested values.
CSV_OPTIONS = {"header": True, "mode": "PERMISSIVE", "escape": '"'}


def is_document(path: Column) -> Column:
    """Whether a file is a document, by its name alone."""
    return F.lower(F.regexp_extract(path, r"([^/.]*)$", 1)).isin(*DOCUMENT_TYPES)


def classify(listing: DataFrame) -> DataFrame:
    """file_id, path, file_name, table_name, file_type, kind, reader for each listed file."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    has_dot = name.contains(".")
    table = F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    ftype = F.when(has_dot, F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(name)
    low = F.lower(ftype)
    kind = F.when(is_document(F.col("path")), F.lit("document")).otherwise(F.lit("table"))
    reader = (F.when(kind == "document", F.lit(None).cast("string"))
              .when(low == "csv", F.lit("csv"))
              .when(low == "parquet", F.lit("parquet"))
              .otherwise(F.lit("json")))
    return listing.select("file_id", "path", name.alias("file_name"), table.alias("table_name"),
                          ftype.alias("file_type"), kind.alias("kind"), reader.alias("reader"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files under `folder` (recursively) without their bytes: a stable file_id
    (hash of the path), path, modification_time and length."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
               .select("path", "modificationTime", "length"))
    return listing.select(F.xxhash64("path").alias("file_id"), "path",
                          F.col("modificationTime").alias("modification_time"), "length")


@dataclass
class LandedRead:
    """A parsed landed file: the well-formed records and the malformed ones."""
    data: DataFrame
    corrupt: DataFrame | None
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def _with_corrupt(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])


def read_landed(spark: SparkSession, location: str, reader: str,
                schema: StructType | None = None) -> LandedRead:
    """Read one landed table file with the reader its type calls for.

    CSV: header row, inferred types (or `schema`), lines whose field count differs
    from the header set aside. JSON lines: inferred types, unparsable lines set aside.
    Parquet: the embedded schema. The parsed rows are persisted for the duration of
    the load because Spark cannot query the malformed-record column of a raw text
    scan on its own.
    """
    reader = reader.lower()
    if reader == "parquet":
        return LandedRead(spark.read.parquet(location), None)
    if reader == "csv":
        base = spark.read.options(**CSV_OPTIONS)
        if schema is None:
            schema = base.option("inferSchema", True).csv(location).schema
        parsed = (base.schema(_with_corrupt(schema)).option("columnNameOfCorruptRecord", CORRUPT)
                  .option("enforceSchema", True).csv(location))
    else:
        base = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        inferred = base.json(location).schema if schema is None else schema
        if CORRUPT in inferred.names:
            inferred = StructType([f for f in inferred.fields if f.name != CORRUPT])
        if not inferred.fields:
            # no line parses as a record: every non-blank line is malformed
            lines = spark.read.text(location).filter(F.trim("value") != "")
            return LandedRead(spark.createDataFrame([], StructType([])),
                              lines.select(F.col("value").alias("record")))
        parsed = base.schema(_with_corrupt(inferred)).json(location)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    parsed.count()  # materialise, so later queries read the persisted rows
    good = parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record"))
    return LandedRead(good, bad, parsed)
