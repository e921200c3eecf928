"""The values that a stream has shown so far, as digests, each stored once.

A batch adds only what no earlier batch had. The sets of FAN batches are merged into one, as
are FAN of those and so on, so few files are read however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landward.operators.columns import text
from landward.sinks.store import delete_path, path_exists

FAN = 8
SCHEMA = "column_name string, digest binary"


def digest(value: Column) -> Column:
    """16 bytes that stand for a text; none for null."""
    return F.coalesce(F.substring(F.unhex(F.sha2(value, 256)), 1, 16), F.lit(b""))


class SeenValues:
    """Distinct values of each column over the batches 0, 1, 2 ... of a stream, under one folder.

    A batch that is run again after a failure replaces its own set.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._merged: list[str] = []  # made by this object, and no longer needed once its next batch begins

    def _path(self, level: int, n: int) -> str:
        return f"{self.folder}/level={level}/set={n}"

    def _stored(self, level: int, n: int) -> list[str]:
        """The folders that hold a set: its own, or those it is merged from if that was never finished."""
        if level == 0 or path_exists(self.spark, f"{self._path(level, n)}/_SUCCESS"):
            return [self._path(level, n)]
        return [path for part in range(n * FAN, (n + 1) * FAN) for path in self._stored(level - 1, part)]

    def before(self, batch: int) -> DataFrame:
        """(column_name, digest) of all values in batches before this one. No row comes twice."""
        paths, level = [], 0
        while batch:
            paths += [path for n in range(batch - batch % FAN, batch) for path in self._stored(level, n)]
            batch, level = batch // FAN, level + 1
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the values of a batch's rows that are new."""
        while self._merged:
            delete_path(self.spark, self._merged.pop())
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), digest(text(c)).alias("digest")) for c in rows.columns])
        new = rows.select(F.inline(cells)).distinct().join(self.before(batch), ["column_name", "digest"], "left_anti")
        new.write.mode("overwrite").parquet(self._path(0, batch))
        level, count = 0, batch + 1
        while count % FAN == 0:
            count //= FAN
            parts = [self._path(level, n) for n in range((count - 1) * FAN, count * FAN)]
            held = [path for n in range((count - 1) * FAN, count * FAN) for path in self._stored(level, n)]
            level += 1
            self.spark.read.schema(SCHEMA).parquet(*held).coalesce(max(1, len(held) // FAN)).write.mode("overwrite").parquet(
                self._path(level, count - 1))
            self._merged += parts
