"""Rescoring, interrupted loads, audited writes and published control tables, with expected rows written by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from landward.operators import policy
from landward.operators.policy import POLICY_SCHEMA
from landward.operators.registry import REGISTRY_SCHEMA
from landward.plans import landing
from landward.sinks.store import LakeStore, write_audited

RATES = "table_name string, column_name string, " + ", ".join(f"{kind}_rate double" for kind in (
    "ip", "time", "phone", "link", "date", "email"))


def version(table: str, stamp: int, columns: dict[str, tuple[bool, bool, str]]) -> list[tuple]:
    return [(table, c, *[0.1] * 6, flag, review, kind, "steward", stamp) for c, (flag, review, kind) in columns.items()]


def test_a_rescore_carries_earlier_decisions_forward(spark):
    rates = [("A", "mail", 0.0, 0.0, 0.0, 0.0, 0.0, 0.35), ("A", "name", *[0.0] * 6), ("A", "new", *[0.34] * 6),
             ("B", "plain", *[0.0] * 6), ("C", "x", *[0.0] * 6), ("D", "x", *[None] * 6)]
    previous = (version("A", 1, {"name": (True, False, "default"), "mail": (False, False, "all")})
                + version("B", 1, {"plain": (False, False, "not_defined")})
                + version("C", 1, {"x": (False, False, "Not Identified"), "gone": (True, False, "numeric")}))
    rows = policy.rescore(spark.createDataFrame(rates, RATES), spark.createDataFrame(previous, POLICY_SCHEMA), "me", 7).collect()
    assert {(r.table_name, r.column_name): (r.pii_flag, r.review_flag, r.encryption_type, r.update_time_stamp) for r in rows} == {
        ("A", "mail"): (True, True, "all", 7), ("A", "name"): (True, True, "default", 7), ("A", "new"): (False, True, "Not Identified", 7),
        ("B", "plain"): (False, False, "Not Identified", 7), ("C", "x"): (False, True, "Not Identified", 7),
        ("D", "x"): (False, True, "Not Identified", 7)}


def test_an_interrupted_load_is_rescored_from_its_archive(spark, scratch):
    store = LakeStore(spark, f"{scratch}/lake")
    store.seed_control("schema_registry", spark.createDataFrame(
        [("T", "mail", 1, "string", "me", stamp) for stamp in (1, 5, 9)] + [("Lost", "x", 1, "string", "me", 9)], REGISTRY_SCHEMA))
    store.seed_control("pii_policy", spark.createDataFrame(version("T", 1, {"mail": (False, False, "all")}), POLICY_SCHEMA))
    store.write_archive(spark.createDataFrame([("a@b.example",)], "mail string"), "T", 9)
    found = landing.resume_interrupted_ingest(spark, scratch, f"{scratch}/lake").collect()
    assert {(r.table_name, r.update_time_stamp, r.action) for r in found} == {("T", 5, "skip"), ("T", 9, "rescore"), ("Lost", 9, "rescore")}
    latest = policy.latest_policy(store.read_control("pii_policy", "T")).collect()
    assert [(r.column_name, r.email_rate, r.pii_flag, r.update_time_stamp) for r in latest] == [("mail", 1.0, True, 9)]
    again = landing.resume_interrupted_ingest(spark, scratch, f"{scratch}/lake").collect()
    assert {(r.table_name, r.action) for r in again if r.action == "rescore"} == {("Lost", "rescore")}


def test_audited_writes_keep_to_their_mode(spark, scratch):
    df, path = spark.createDataFrame([(1,)], "n int"), f"{scratch}/out"
    write_audited(df, path, "error", "ann", 1)
    write_audited(df, path, "append", "bo", 2)
    write_audited(df, path, "ignore", "cy", 3)
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1, "ann", 1), (1, "bo", 2)}
    with pytest.raises(AnalysisException):
        write_audited(df, path, "error", "ann", 1)
    write_audited(df, path, "overwrite", "di", 4)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "di", 4)]
    with pytest.raises(ValueError):
        write_audited(df.withColumnRenamed("n", "Update_User_Name"), path, "append", "ann", 1)


def test_published_tables_show_later_writes(spark, scratch):
    store = LakeStore(spark, f"{scratch}/lake")
    store.publish_sql_tables()
    assert spark.sql("SELECT * FROM pii_policy").count() == 0
    store.write_control("pii_policy", spark.createDataFrame(version("T", 1, {"a": (True, False, "all")}), POLICY_SCHEMA))
    store.write_control("pii_policy", spark.createDataFrame(version("T", 2, {"a": (False, False, "all")}), POLICY_SCHEMA))
    rows = spark.sql("SELECT pii_flag FROM pii_policy WHERE table_name = 'T' ORDER BY update_time_stamp").collect()
    assert [r[0] for r in rows] == [True, False]
