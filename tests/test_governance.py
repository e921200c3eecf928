"""Profiles, scores and control-table queries against DuckDB and hand-built cases."""

from __future__ import annotations

import duckdb
import pytest

from landward.operators import policy as pol
from landward.operators import registry, scoring
from landward.operators.columns import column_stats, distinct_counts
from landward.plans import governance, landing


def _duck(sf_dir, *names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{sf_dir}/{n}.parquet'")
    return con


@pytest.mark.parametrize("query,sql,names", [
    ("latest_registered_schema", governance.LATEST_REGISTERED_SCHEMA_SQL, ("schema_registry",)),
    ("latest_policy_lookup", governance.LATEST_POLICY_LOOKUP_SQL, ("pii_policy",)),
    ("unpoliced_columns", governance.UNPOLICED_COLUMNS_SQL, ("schema_registry", "pii_policy")),
    ("resume_candidates", governance.RESUME_CANDIDATES_SQL, ("schema_registry", "pii_policy")),
])
def test_control_queries_match_sql(spark, odd_dir, query, sql, names):
    ours = getattr(governance, query)(spark, odd_dir)
    theirs = _duck(odd_dir, *names).execute(sql).fetchall()
    assert sorted(tuple(r) for r in ours.collect()) == sorted(tuple(r) for r in theirs)


def test_manifest_matches_sql(spark, odd_dir):
    ours = landing.classify_landing_manifest(spark, odd_dir)
    theirs = _duck(odd_dir, "landed_files").execute(landing.CLASSIFY_LANDING_MANIFEST_SQL).fetchall()
    assert sorted(tuple(r) for r in ours.collect()) == sorted(tuple(r) for r in theirs)


def test_profile_of_odd_rows(spark):
    rows = [(1, "10", None), (2, "9", ""), (2, " a", "é"), (3, None, "漢字")]
    df = spark.createDataFrame(rows, "id bigint, s string, t string")
    stats = {r.column_name: r for r in column_stats(df, rates=False).collect()}
    assert stats["s"].minimum_value == " a" and stats["s"].maximum_value == "9"
    assert stats["s"].missing_count == 1 and stats["t"].minimum_length == 0
    assert stats["t"].maximum_length == 2 and stats["t"].average_length == 1.0
    distinct = {r.column_name: r.number_of_unique_values for r in distinct_counts(df).collect()}
    assert distinct == {"id": 3, "s": 4, "t": 4}


def test_rates_threshold_and_empty(spark):
    rows = [("10.0.0.1",)] * 7 + [("none",)] * 13
    df = spark.createDataFrame(rows, "ip string")
    flags = scoring.pii_flags(scoring.hit_rates(df)).collect()[0]
    assert flags.max_rate == 0.35 and flags.pii_flag is True
    empty = spark.createDataFrame([], "ip string")
    draft = scoring.draft_policy(scoring.hit_rates(empty), "T", "u", 1).collect()[0]
    assert draft.ip_rate is None and draft.pii_flag is False and draft.review_flag is True


def test_drift_cases(spark):
    reg = spark.createDataFrame([("T", "id", 1, "bigint", "u", 1), ("T", "name", 2, "string", "u", 1),
                                 ("T", "old", 1, "string", "u", 0)], registry.REGISTRY_SCHEMA)

    def verdict(cols, table="T"):
        snap = spark.createDataFrame([(table, i + 1, n, t) for i, (n, t) in enumerate(cols)],
                                     registry.SNAPSHOT_SCHEMA)
        return registry.verdicts(registry.drift_check(snap, reg)).collect()[0].verdict

    assert verdict([("id", "bigint"), ("name", "string")]) == "unchanged"
    assert verdict([("id", "bigint"), ("full_name", "string")]) == "changed"
    assert verdict([("id", "string"), ("name", "string")]) == "changed"
    assert verdict([("name", "string"), ("id", "bigint")]) == "changed"
    assert verdict([("id", "bigint")]) == "changed"
    assert verdict([("id", "bigint")], table="U") == "new"


def test_routes_fail_closed(spark):
    reg = spark.createDataFrame([("A", "x", 1, "string", "u", 1), ("B", "x", 1, "string", "u", 1),
                                 ("C", "x", 1, "string", "u", 1), ("C", "y", 2, "string", "u", 1),
                                 ("D", "x", 1, "string", "u", 1)], registry.REGISTRY_SCHEMA)
    rows = [("A", "x", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, False, False, "not_defined", "u", 2),
            ("B", "x", 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, True, False, "numeric", "u", 2),
            ("C", "x", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, False, False, "not_defined", "u", 2)]
    policy = spark.createDataFrame(rows, pol.POLICY_SCHEMA)
    routes = {r.table_name: r.route for r in pol.route_decision(reg, policy).collect()}
    assert routes == {"A": "non_pii", "B": "masked", "C": "review", "D": "review"}


def test_rescoring_reads_each_table_once(spark, scratch, monkeypatch):
    tables = {name: spark.createDataFrame([(f"a{n}@b.example",) for n in range(rows)], "mail string")  # made-up addresses
              for name, rows in (("bike_status", 3), ("patient_information", 4), ("patient_notes", 5))}
    tables |= {"schema_registry": spark.createDataFrame([], registry.REGISTRY_SCHEMA), "pii_policy": spark.createDataFrame([], pol.POLICY_SCHEMA)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    scored, rates = spark.sparkContext.accumulator(0), scoring.hit_rates

    def counted(batches):
        for batch in batches:
            scored.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(scoring, "hit_rates", lambda df: rates(df.mapInArrow(counted, df.schema)))
    found = governance.rescore_on_drift(spark, scratch, f"{scratch}/lake", "tester", 2701010000).collect()
    assert [(r.column_name, r.email_rate, r.pii_flag) for r in found] == [("mail", 1.0, True)] * 3
    assert scored.value == 12
