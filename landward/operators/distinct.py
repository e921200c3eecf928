"""Distinct values of each column over many loads, from a small sketch that is kept of every load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landward.operators.columns import col

#: Size of a sketch: 2 to this power bytes at most. The standard error is then 0.8%.
SKETCH_BITS = 14


def sketch_loads(df: DataFrame, load: str) -> DataFrame:
    """(load, column_name, load_rows, has_null, sketch) for each load and column but `load` itself, in one pass.

    Sketches grow with the distinct values up to a fixed size. Values count as text.
    """
    columns = [c for c in df.columns if c != load]
    figures = [part for n, c in enumerate(columns) for part in (
        F.count_if(col(c).isNull()).alias(f"null{n}"), F.hll_sketch_agg(col(c).cast("string"), F.lit(SKETCH_BITS)).alias(f"sketch{n}"))]
    rows = df.groupBy(load).agg(F.count("*").alias("load_rows"), *figures)
    cells = [F.struct(F.lit(c).alias("column_name"), (F.col(f"null{n}") > 0).alias("has_null"), F.col(f"sketch{n}").alias("sketch"))
             for n, c in enumerate(columns)]
    return rows.select(load, "load_rows", F.inline(F.array(*cells)))


def running_totals(sketches: DataFrame, keys: list[str], order: str) -> DataFrame:
    """`sketches` with total_values: the distinct values in a load and all loads before it, null counting as one.

    Sketches of the same values add nothing, so a load that is repeated changes no total.
    """
    so_far = Window.partitionBy(*keys, "column_name").orderBy(order)
    seen = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return sketches.withColumn("total_values", seen + F.bool_or("has_null").over(so_far).cast("long")).drop("sketch", "has_null")
