"""Layouts of many files read by one scan, against Spark's own reader on each file."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landward.operators.registry import REGISTRY_SCHEMA
from landward.plans import landing
from landward.sources import layouts

VALUES = ["2026-03-27", "2026-03-27 10:11", "2026-3-7", "19:24", "99999999999999999999", "0012", "1.0", "NaN", "True", "yes",
          " 5", "+5", "", "2012\n2012-05-01", "5\n1.5", "5\ntrue", "2026-05-01\n2026-05-01 10:00:00", "99999999999\n5"]
WHOLE = ["", "a,b\n", "a,a,,B,b\n1,2,3,4,5\n", '\n\n a ,"b,c"\n\n1,2\n3\n4,5,6\n', 'a"b,c\n"x""y",z\n']


def write(folder: str, texts: list[str], ending: str) -> list[tuple]:
    """Files of the given texts, in names with signs that paths treat specially."""
    rows = []
    for n, text in enumerate(texts):
        path = os.path.join(folder, f"T {n}+%20[x].{ending}")
        with open(path, "w") as file:
            file.write(text)
        rows.append((n, path))
    return rows


def test_csv_layouts_equal_inference_by_file(spark, scratch):
    columns = ["a,b\n" + "".join(f"{value},x\n" for value in text.split("\n")) for text in VALUES]
    rows = write(scratch, columns + WHOLE, "csv")
    found = layouts.csv_layouts(spark.createDataFrame(rows, "file_id bigint, location string")).collect()
    assert len(found) == len(rows)
    for row in found:
        path = rows[row.file_id][1].replace("[", "\\[").replace("]", "\\]")
        one = spark.read.csv(path, header=True, escape='"', inferSchema=True)
        assert (row.column_names, row.column_types) == (one.columns, [f.dataType.simpleString() for f in one.schema]), row
    counts = {row.file_id: row.row_count for row in found}
    assert [counts[len(VALUES) + n] for n in range(len(WHOLE))] == [0, 0, 1, 3, 1]


def test_json_and_parquet_layouts(spark, scratch):
    rows = write(scratch, ['{"b": 1, "it\'s": {"x": [1.5]}}\n{broken\n\n{"a": null, "b": "x"}\n[1]\n', "", "text\n"], "json")
    found = layouts.json_layouts(spark.createDataFrame(rows, "file_id bigint, location string")).orderBy("file_id").collect()
    assert [tuple(row) for row in found] == [
        (0, ["a", "b", "it's"], ["string", "string", "struct<x:array<double>>"], 2, 2), (1, [], [], 0, 0), (2, [], [], 0, 1)]
    pq.write_table(pa.table({"n": pa.array([1, 2], pa.uint32()), "t": pa.array([0, 1], pa.timestamp("us", "UTC"))}), f"{scratch}/t.parquet")
    rows = [(7, f"{scratch}/t.parquet"), rows[2]]
    found = layouts.parquet_layouts(spark.createDataFrame(rows, "file_id bigint, location string")).orderBy("file_id").collect()
    assert [tuple(row) for row in found] == [(2, None, None, None), (7, ["n", "t"], ["bigint", "timestamp"], 2)]


@pytest.mark.parametrize("split", ["64", "128m"])
def test_misfits_keep_their_line_number(spark, scratch, split):
    lines = ["n,day", *[f"{n},2026-01-01" for n in range(50)]]
    lines[9], lines[20], lines[40] = "", "x,2026-01-01", "1,2,3"
    (file_id, path), = write(scratch, ["\n".join(lines)], "csv")
    files = spark.createDataFrame([(file_id, path, path, "T", "csv")],
                                  "file_id bigint, path string, location string, table_name string, reader string")
    columns = spark.createDataFrame([("T", "n", 1, "int", "u", 1), ("T", "day", 2, "date", "u", 1)], REGISTRY_SCHEMA)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        row = landing.read_csv_with_registry(spark, files, columns, f"{scratch}/bad").first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert (row.row_count, row.bad_rows) == (49, 2)
    bad = spark.read.parquet(f"{scratch}/bad").orderBy("line").collect()
    assert [(r.line, r.record) for r in bad] == [(21, "x,2026-01-01"), (41, "1,2,3")]
