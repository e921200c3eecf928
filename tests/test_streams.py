"""Streams of tables that are stored as many files."""

from __future__ import annotations

import os

from landward.plans import streaming


def profile(spark, folder: str, state: str) -> dict[str, tuple]:
    rows = streaming.stream_column_profile(spark, folder, state).collect()
    return {r.column_name: (r.number_of_rows, r.number_of_unique_values, r.minimum_value, r.maximum_value) for r in rows}


def batches(state: str) -> int:
    return sum(name.startswith("batch=") for name in os.listdir(f"{state}/state/partials"))


def test_small_files_share_a_batch(spark, scratch, monkeypatch):
    spark.range(60).selectExpr("id % 7 AS station_id", "id AS bikes").repartition(12).write.parquet(f"{scratch}/bike_status.parquet")
    expected = {"station_id": (60, 7, "0", "6"), "bikes": (60, 60, "0", "9")}
    assert profile(spark, scratch, f"{scratch}/whole") == expected
    assert batches(f"{scratch}/whole") == 1
    monkeypatch.setattr(streaming, "BATCH_BYTES", 3000)  # a few files each
    assert profile(spark, scratch, f"{scratch}/parts") == expected
    assert 1 < batches(f"{scratch}/parts") < 12


def test_hit_rates_of_small_files_share_a_batch(spark, scratch):
    notes = spark.range(20).selectExpr("id AS note_id", "if(id < 5, 'mail ann@example.com', 'nothing') AS note")  # made up for the test
    notes.repartition(8).write.parquet(f"{scratch}/patient_notes.parquet")
    rates = {r.column_name: r.email_rate for r in streaming.stream_pii_hit_rates(spark, scratch, f"{scratch}/rates").collect()}
    assert rates == {"note_id": 0.0, "note": 0.25}
    assert batches(f"{scratch}/rates") == 1
