"""Write an intermediate table to the cluster's shared folder and read it again."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.session import shared_dir


def stage(df: DataFrame, label: str, group_bytes: int | None = None) -> DataFrame:
    """The rows of df, written once as Parquet, so that a lost executor costs no second run.

    `group_bytes` sets the size of the files' row groups, for tables with very long rows. The
    files stay until whoever owns the shared folder clears it.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")
    df.write.options(**({"parquet.block.size": group_bytes} if group_bytes else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(stored: DataFrame, name: str) -> DataFrame:
    """The rows of a table read from Parquet files, with a column `name` (long) that no two share.

    A row's number comes from its file's and its place there, so every reading gives the same. The
    files' numbers are a stored table, which Spark joins as its size allows.
    """
    path = F.col("_metadata.file_path").alias("__file")
    files = stage(stored.select(path).distinct().coalesce(1).withColumn("__number", F.monotonically_increasing_id()), "files")
    placed = stored.select("*", path, F.col("_metadata.row_index").alias("__index"))
    return placed.join(files, "__file").select(*[F.col(f"`{c}`") for c in stored.columns],
                                               (F.shiftleft("__number", 40) + F.col("__index")).alias(name))
