"""Nested masking, renamed columns and distinct values across loads, with expected rows written by hand."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landward.operators import distinct, nested, renames
from landward.operators.policy import POLICY_SCHEMA
from landward.plans import governance, masking
from landward.sinks.store import LakeStore
from landward.streaming import seen

KEY, TWEAK = bytes(range(16)), b"tweak"  # made up for the tests
NESTED = ("id int, tags array<string>, who struct<name:string,mails:array<struct<at:string,main:boolean>>>, "
          "more map<string,int>, grid array<array<double>>")
# Made-up people.
PEOPLE = [
    (1, ["a", None], ("Ann", [("ann@x.example", True), (None, False), ("b@y.example", None)]), {"k": 1}, [[1.5], [], None, [2.0, None]]),
    (2, None, None, None, None),
    (3, [], (None, []), {}, []),
    (4, ["z"], ("Bo", [("c@z.example", True), ("none", False)]), None, [[3.0]]),
]


def test_nested_records_are_masked_in_place(spark, scratch):
    df = spark.createDataFrame(PEOPLE, NESTED)
    rows = {r.path: (r.value_count, r.pii_flag, r.changed_count) for r in masking.mask_nested(df, f"{scratch}/out", KEY, TWEAK).collect()}
    assert rows == {"id": (4, False, 0), "tags": (2, False, 0), "who.name": (2, False, 0), "who.mails.at": (4, True, 4),
                    "who.mails.main": (4, False, 0), "more": (2, False, 0), "grid": (3, False, 0)}
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.schema.simpleString() == df.schema.simpleString()
    changed = {r.id: r for r in stored.collect()}
    for row in df.collect():
        now = changed[row.id]
        assert (now.tags, now.more, now.grid) == (row.tags, row.more, row.grid)
        if row.who is not None:
            assert now.who.name == row.who.name and [m.main for m in now.who.mails] == [m.main for m in row.who.mails]
            assert [m.at is None for m in now.who.mails] == [m.at is None for m in row.who.mails]
    formats = nested.fit_leaves(df, ["who.mails.at"])
    back = nested.mask_leaves(stored, formats, KEY, TWEAK, decrypt=True).select("now.*")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_numbers_in_lists_become_text(spark):
    df = spark.createDataFrame([([{"ssn": 7}, {"ssn": None}, {"ssn": 123456789}],), (None,)], "rows array<struct<ssn:long>>")
    formats = nested.fit_leaves(df, ["rows.ssn"])
    masked = nested.mask_leaves(df, formats, KEY, TWEAK)
    assert masked.schema["now"].dataType.simpleString() == "struct<rows:array<struct<ssn:string>>>"
    assert masked.first().now.rows[0].ssn.isdigit() and len(masked.first().now.rows[0].ssn) == 2
    back = nested.mask_leaves(masked.select("now.*"), formats, KEY, TWEAK, decrypt=True).select("now.*").collect()
    assert [r and [x.ssn for x in r] for r, in back] == [["07", None, "123456789"], None]


def test_vanished_columns_and_their_new_names(spark, scratch):
    earlier = spark.createDataFrame([(n, f"m{n}", f"{n}", None, "x") for n in range(8)], "id int, mail string, code string, none string, Same string")
    later = spark.createDataFrame([(f"m{n}", n, n, "x") for n in range(4, 10)] * 2, "b string, a int, a2 long, same string")
    found = renames.renamed_columns(earlier, later, ["mail", "code", "none", "Same", "id", "unknown"]).collect()
    assert {tuple(r) for r in found} == {("mail", "b", 4 / 10), ("code", "a", 4 / 10), ("id", "a", 4 / 10), ("none", None, 0.0),
                                         ("Same", "same", 1.0)}
    policy = spark.createDataFrame([("T", c, *[0.0] * 6, flag, False, "all", "tester", 1) for c, flag in (("mail", True), ("id", False))],
                                   POLICY_SCHEMA)
    store = LakeStore(spark, f"{scratch}/lake")
    assert governance.find_renamed_columns(store, "T", earlier, later, policy).count() == 1
    queue = spark.read.parquet(f"{scratch}/lake/review_queue").first()
    assert queue.table_name == "T" and [tuple(x) for x in queue.likely_renamed] == [("mail", "b", 0.4)]
    assert renames.renamed_columns(earlier, earlier, ["mail"]).count() == 0
    assert renames.renamed_columns(earlier, earlier.select("id"), ["mail"]).first().candidate is None


def test_distinct_values_over_loads(spark, scratch):
    rng = random.Random(4)
    rows = [(load, rng.randrange(30_000), rng.choice(["a", "b", None])) for load in range(1, 6) for _ in range(8000)]
    df = spark.createDataFrame(rows, "stamp long, n int, kind string")
    store = LakeStore(spark, f"{scratch}/lake")
    governance.distinct_across_loads(store, "T", df.filter("stamp in (4, 5)"), "tester")
    governance.distinct_across_loads(store, "T", df.filter("stamp <= 3"), "tester")
    found = governance.distinct_across_loads(store, "T", df.filter("stamp = 4"), "tester").collect()
    assert len(found) == 10
    for row in found:
        seen = {(n if row.column_name == "n" else kind) for load, n, kind in rows if load <= row.update_time_stamp}
        assert row.load_rows == 8000 and abs(row.total_values - len(seen)) <= 0.05 * len(seen)
    size = distinct.sketch_loads(df, "stamp").agg(F.max(F.length("sketch"))).first()[0]
    assert size < 2 ** distinct.SKETCH_BITS + 100


def test_a_stream_stores_each_value_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen, "FAN", 2)
    batches = [[1, 2, None], [2, 3], [1, 2, 3, None], [4], [5, 5], [5, 6], [7], [1, 7], [8]]
    values = seen.SeenValues(spark, f"{scratch}/seen")
    known: set = set()
    for n, batch in enumerate(batches):
        df = spark.createDataFrame([(v, "same") for v in batch], "n int, kind string")
        values.add(df, n)
        if n in (3, 4):  # the batch runs again after a failure, in a new process
            values = seen.SeenValues(spark, f"{scratch}/seen")
            values.add(df, n)
        known |= set(batch)
        counts = {r.column_name: r["count"] for r in values.before(n + 1).groupBy("column_name").count().collect()}
        assert counts == {"n": len(known), "kind": 1}
    assert spark.read.schema(seen.SCHEMA).parquet(f"{scratch}/seen/level=0/set=8").count() == 1
