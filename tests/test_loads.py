"""Loads of landed files: exact counts, failures, zones, masking and replays."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from landward.operators import masking, policy
from landward.operators.columns import distinct_counts
from landward.plans import landing, streaming
from landward.plans import masking as zones
from landward.sinks.store import LakeStore

KEY, TWEAK = bytes(range(16)), b"tweak"  # made up for the tests

# Made-up rows with JSON text, a quoted comma, and one line with a field too many.
CSV = 'id,tags,note\n01,"{""a"": 6, ""b"": ""zan""}","x, y"\n02,"[""q""]",\n03,{},z,extra\n04,,"say ""hi"""\n'


def land(scratch: str, files: dict[str, str | bytes]) -> list[tuple]:
    """Write landed files, a minute apart, and list them."""
    rows = []
    for n, (name, content) in enumerate(files.items()):
        path = os.path.join(scratch, str(n), name)
        os.makedirs(os.path.dirname(path))
        with open(path, "wb") as file:
            file.write(content.encode() if isinstance(content, str) else content)
        rows.append((n, path, datetime(2026, 1, 1, 10, n)))
    return rows


def manifest(spark, rows: list[tuple]):
    listing = spark.createDataFrame(rows, "file_id bigint, path string, modification_time timestamp")
    return (landing.classify(listing).join(listing.drop("path"), "file_id")
            .withColumn("location", F.col("path")).withColumn("uploaded_by", F.lit("tester")))


def registry(table: str, columns: dict[str, str]) -> list[tuple]:
    return [(table, c, n, t, "tester", 2501010000) for n, (c, t) in enumerate(columns.items(), 1)]


def policy_rows(table: str, columns: dict[str, bool]) -> list[tuple]:
    return [(table, c, *[0.0] * 6, flag, False, "default", "tester", 2501010000) for c, flag in columns.items()]


def test_csv_rows_with_json_text_are_kept(spark, scratch):
    files = manifest(spark, land(scratch, {"Tags.csv": CSV}))
    assert landing.read_csv_files(spark, files).first().row_count == 4
    types = {"id": "string", "tags": "string", "note": "string"}
    columns = spark.createDataFrame(registry("Tags", types), landing.registry.REGISTRY_SCHEMA)
    row = landing.read_csv_with_registry(spark, files, columns, f"{scratch}/bad").first()
    assert (row.row_count, row.bad_rows) == (4, 1)
    bad = spark.read.parquet(f"{scratch}/bad").first()
    assert bad.line == 4 and bad.record == "03,{},z,extra"
    store = LakeStore(spark, f"{scratch}/lake")
    load = landing.ingest_batch(spark, store, files, KEY, TWEAK).first()
    assert (load.status, load.row_count) == ("loaded", 3)
    kept = store.read_zone("archive", "Tags", load.stamp).orderBy("id").collect()
    assert [r.tags for r in kept] == ['{"a": 6, "b": "zan"}', '["q"]', None] and kept[2].note == 'say "hi"'


def test_batch_masks_scans_and_releases(spark, scratch):
    people = [{"name": f"Ann {n}", "born": f"0{n + 1}/02/1990", "note": f"n{n}@x.example"} for n in range(9)]
    lines = "\n".join(map(json.dumps, people))
    files = manifest(spark, land(scratch, {
        "People.json": lines, "Broken.parquet": b"PAR1 not a table", "New.json": '{"mail": "a@b.example"}', "Empty.json": "no record\n"}))
    store = LakeStore(spark, f"{scratch}/lake")
    columns = dict.fromkeys(sorted(people[0]), "string")
    store.seed_control("schema_registry", spark.createDataFrame(registry("People", columns), landing.registry.REGISTRY_SCHEMA))
    flags = {"born": True, "name": True, "note": False}
    store.seed_control("pii_policy", spark.createDataFrame(policy_rows("People", flags), policy.POLICY_SCHEMA))
    loads = landing.ingest_batch(spark, store, files, KEY, TWEAK)
    found = {r.table_name: r for r in loads.collect()}
    assert {t: (r.status, r.row_count, r.route) for t, r in found.items()} == {
        "People": ("loaded", 9, "masked"), "Broken": ("failed", None, None), "New": ("loaded", 1, "review"),
        "Empty": ("loaded", 0, "review")}
    assert found["People"].masked_columns == ["born", "name"]
    zone = store.read_zone("masked", "People", found["People"].stamp).collect()
    assert not {r.born for r in zone} & {p["born"] for p in people} and not {r.name for r in zone} & {p["name"] for p in people}
    states = {r.table_name: r for r in landing.reconcile(spark, store, files, loads).collect()}
    assert {t: (r.state, r.landed_records, r.quarantined_records, r.archived_rows, r.zone_rows) for t, r in states.items()} == {
        "People": ("balanced", 9, 0, 9, 9), "Broken": ("failed", None, None, None, None), "New": ("balanced", 1, 0, 1, 1),
        "Empty": ("balanced", 1, 1, 0, 0)}
    # The load left the addresses readable; flagging them later does not hide that.
    later = [(*r[:-1], 2701010000) for r in policy_rows("People", flags | {"note": True})]
    store.write_control("pii_policy", spark.createDataFrame(later + [
        (*r[:-1], 2701010000) for r in policy_rows("New", {"mail": True})], policy.POLICY_SCHEMA))
    leaks = landing.leak_scan(spark, store, loads).collect()
    assert [(r.table_name, r.column_name, r.kind) for r in leaks] == [("People", "note", "email")]
    waiting = loads.filter("table_name = 'New'")
    released = landing.release_reviewed(spark, store, waiting, KEY, TWEAK, "tester").collect()
    assert [(r.table_name, r.new_route) for r in released] == [("New", "masked")]
    stamp = found["New"].stamp
    assert store.read_zone("masked", "New", stamp).first().mail != "a@b.example"
    assert store.read_zone("review", "New", stamp).count() == 0


def sorts_values(df) -> bool:
    return "SortAggregate" in df._jdf.queryExecution().executedPlan().toString()


def test_profiles_show_ranges_of_readable_columns_only(spark, scratch):
    # Made-up people, and a masked table that arrives with a header alone.
    files = manifest(spark, land(scratch, {"People.json": '{"name": "Bo", "note": "n2"}\n{"name": "Ann", "note": "n10"}\n{"name": "Cy", "note": null}',
                                           "Visits.csv": "name,note\n"}))
    store, columns = LakeStore(spark, f"{scratch}/lake"), {"name": "string", "note": "string"}
    store.seed_control("schema_registry", spark.createDataFrame(
        registry("People", columns) + registry("Visits", columns), landing.registry.REGISTRY_SCHEMA))
    flags = {"name": True, "note": False}
    store.seed_control("pii_policy", spark.createDataFrame(
        policy_rows("People", flags) + policy_rows("Visits", flags), policy.POLICY_SCHEMA))
    assert {r.route for r in landing.ingest_batch(spark, store, files, KEY, TWEAK).collect()} == {"masked"}
    assert {(r.table_name, r.column_name): (r.minimum_value, r.maximum_value) for r in store.read_control("column_profile").collect()} == {
        ("People", "name"): (None, None), ("People", "note"): ("n10", "n2"), ("Visits", "name"): (None, None), ("Visits", "note"): (None, None)}
    assert {(r.table_name, r.column_name, r.format) for r in store.cipher_formats().collect()} == {
        ("People", "name", "default"), ("Visits", "name", "default")}


def test_a_later_file_without_records_replaces_an_earlier_one(spark, scratch):
    rows = land(scratch, {"T.json": '{"a": 1}', "U.json": '{"a": 1}', "T.dat": "no record\n"})
    files = manifest(spark, [(n, path, datetime(2026, 1, 1, 10)) for n, path, _ in rows])
    store = LakeStore(spark, f"{scratch}/lake")
    loads = landing.ingest_batch(spark, store, files, KEY, TWEAK)
    assert store.read_zone("archive", "T", 2601011000).columns == ["a"]
    states = {r.file_id: (r.state, r.archived_rows) for r in landing.reconcile(spark, store, files, loads).collect()}
    assert states == {0: ("replaced", None), 1: ("balanced", 1), 2: ("balanced", 0)}


def test_loads_of_one_batch_follow_each_other(spark, scratch):
    # Made-up files: three deliveries, one of them with a new column, one without rows.
    rows = land(scratch, {"T.csv": "id,mail\n1,a@b.example\n", "T.json": '{"id": 2, "mail": "none"}', "U.csv": "id,at\n",
                          "T.dat": '{"id": 3, "mail": "none", "more": [1, 2]}', "U.json": '{"at": "2026-01-01", "id": 1}'})
    store = LakeStore(spark, f"{scratch}/lake")
    loads = landing.ingest_batch(spark, store, manifest(spark, rows), KEY, TWEAK).collect()
    assert [(r.file_id, r.row_count, r.schema_verdict, r.route) for r in loads] == [
        (0, 1, "new", "review"), (1, 1, "changed", "review"), (2, 0, "new", "review"), (3, 1, "changed", "review"), (4, 1, "changed", "review")]
    stamps = [r.stamp for r in loads]
    flags = {(r.update_time_stamp, r.column_name): r.pii_flag for r in store.read_control("pii_policy", "T").collect()}
    assert flags[stamps[3], "mail"] and not flags[stamps[3], "more"]  # flagged since the first load
    assert dict(store.read_zone("archive", "T", stamps[3]).dtypes) == {"id": "bigint", "mail": "string", "more": "array<bigint>"}
    assert store.read_zone("review", "U", stamps[2]).columns == ["id", "at", "user_name", "time_stamp"]
    assert not os.listdir(f"{scratch}/lake/loading")


def test_a_missing_file_is_tried_again(spark, scratch):
    rows = land(scratch, {"Early.json": '{"a": 1}', "Late.parquet": b"", "Bad.parquet": b"not a table at all"})
    os.rename(rows[1][1], f"{rows[1][1]}.away")
    manifest(spark, rows).write.parquet(f"{scratch}/manifest")
    store = LakeStore(spark, f"{scratch}/lake")

    def run() -> dict:
        done = streaming.stream_ingest(spark, f"{scratch}/manifest", store, KEY, TWEAK, f"{scratch}/state")
        return {r.table_name: (r.status, r.row_count) for r in done.collect()}

    with pytest.raises(StreamingQueryException):
        run()
    spark.createDataFrame([(1,), (2,)], "b long").coalesce(1).write.parquet(f"{scratch}/late")
    part = next(name for name in os.listdir(f"{scratch}/late") if name.endswith(".parquet"))
    os.rename(f"{scratch}/late/{part}", rows[1][1])
    assert run() == {"Early": ("loaded", 1), "Late": ("loaded", 2), "Bad": ("failed", None)}


def test_quality_history_names_each_change(spark):
    # Made-up profiles: (table, stamp, column, rows, share missing).
    rows = [("T", 1, "a", 10, 0.5), ("T", 1, "b", 10, 0.0), ("T", 1, "c", 10, 1.0), ("T", 1, "d", 10, 0.0),
            ("T", 2, "a", 4, 0.25), ("T", 2, "b", 4, 1.0), ("T", 2, "c", 4, 0.0), ("T", 2, "e", 4, 0.0),
            ("T", 3, "a", 0, None), ("t", 2, "a", 1, 0.0)]
    profiles = spark.createDataFrame(rows, "table_name string, update_time_stamp bigint, column_name string, "
                                           "number_of_rows bigint, percent_missing double")
    found = {(r.table_name, r.stamp, r.column_name): r for r in landing.quality_history(profiles).collect()}
    assert {key: r.change for key, r in found.items()} == {
        **{("T", 1, c): "first_load" for c in "abcd"}, ("t", 2, "a"): "first_load",
        ("T", 2, "a"): "kept", ("T", 2, "b"): "emptied", ("T", 2, "c"): "filled", ("T", 2, "d"): "vanished", ("T", 2, "e"): "added",
        ("T", 3, "a"): "emptied", ("T", 3, "b"): "vanished", ("T", 3, "c"): "vanished", ("T", 3, "e"): "vanished"}
    assert tuple(found["T", 2, "d"])[3:8] == (1, 4, 10, None, 0.0)
    assert tuple(found["T", 3, "a"])[3:8] == (2, 0, 4, None, 0.25)


def test_large_numbers_survive_beside_nulls(spark):
    values = [9007199254740993, None, 0, 7, 99, 100, 9223372036854775807]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").coalesce(1)
    masked = df.select("v", masking.encrypt_bigint("v", KEY, TWEAK).alias("m"))
    rows = masked.select("v", "m", masking.decrypt_bigint("m", KEY, TWEAK).alias("back")).collect()
    assert [r.back for r in rows] == values
    assert all(len(str(r.m)) == len(str(r.v)) for r in rows if r.v and r.v > 99)


def test_distinct_counts_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert {r.column_name: r.number_of_unique_values for r in distinct_counts(df).collect()} == {"a": 0, "b": 0}


def test_streams_read_folders_and_resume(spark, scratch):
    table, state = f"{scratch}/data/bike_status.parquet", f"{scratch}/state"
    rows = spark.range(100).selectExpr("cast(id % 7 as int) station_id", "timestamp'2026-01-01' time")
    rows.repartition(3).write.parquet(table)
    first = {r.column_name: r for r in streaming.stream_column_profile(spark, f"{scratch}/data", state).collect()}
    assert (first["station_id"].number_of_rows, first["station_id"].number_of_unique_values) == (100, 7)
    rows.limit(5).write.mode("append").parquet(table)
    again = {r.column_name: r for r in streaming.stream_column_profile(spark, f"{scratch}/data", state).collect()}
    assert again["station_id"].number_of_rows == 105


@pytest.mark.parametrize("column, flag", [("b", True), (None, False)])
def test_decisions_count_for_their_column(spark, column, flag):
    latest = spark.createDataFrame(policy_rows("T", {"a": False, "b": False}), policy.POLICY_SCHEMA)
    decisions = spark.createDataFrame([(1, "T", column, True, None, True, "r", 2601010000), (2, "t", "a", True, None, False, "r", 2601010000)],
                                      "decision_id bigint, table_name string, column_name string, pii_flag boolean, "
                                      "encryption_type string, release_review boolean, decided_by string, decided_at bigint")
    rows, rejected = policy.apply_decisions(latest, decisions, "tester", 2602010000)
    assert {r.column_name: r.pii_flag for r in rows.collect()} == {"a": False, "b": flag}
    assert [r.reason for r in rejected.collect()] == ["unknown_table"]
