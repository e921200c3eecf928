"""Patients' contact details found in texts, with expected rows written by hand."""

from __future__ import annotations

from landward.plans.traces import find_traces, text_identifiers

# Invented patients; two share a phone number, and one row is repeated.
PATIENTS = [(1, " Ann.Lee@Mail.example ", "(212) 555-0143"), (1, " Ann.Lee@Mail.example ", "(212) 555-0143"),
            (2, "bo@b.example", "+1 212.555.0143"), (3, "b.example@c.example", "555-0199"), (4, None, None), (5, "", "")]
TEXTS = [
    ("note", 1, "Write to ann.lee@mail.EXAMPLE. or ANN.LEE@mail.example--, call 212-555-0143"),
    ("note", 2, "xann.lee@mail.example ann.lee@mail.example.org 555-0199 @ 212-555-014"),
    ("note", 3, "bo@b.example@c.example"),
    ("note", 4, None), ("note", 5, ""),
    ("file", 1, "212 5550143"), ("file", 3, "2125550143"), ("file", 1, "bo@b.example"), ("file", 1, "bo@b.example"),
    ("file", 2, "bo@"), ("file", 2, "b.example"),
]


def test_identifiers_in_every_place(spark):
    """The phone detector takes the first eight of ten digits without a separator, so file 3 has no number."""
    patients = spark.createDataFrame(PATIENTS, "Patient_ID bigint, Email_Address string, Phone_Number string")
    found = find_traces(patients, spark.createDataFrame(TEXTS, "place string, place_id bigint, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("email", "ann.lee@mail.example", "note", 1, 1), ("email", "b.example@c.example", "note", 3, 1),
        ("email", "bo@b.example", "file", 1, 1), ("email", "bo@b.example", "note", 3, 1),
        ("phone", "2125550143", "file", 1, 2), ("phone", "2125550143", "note", 1, 2)]


def test_long_runs_take_linear_time(spark):
    patients = spark.createDataFrame(PATIENTS, "Patient_ID bigint, Email_Address string, Phone_Number string")
    texts = spark.createDataFrame([("note", 1, "a" * 600_000 + "!bo@b.example " + "x@" * 100_000)], "place string, place_id bigint, text string")
    assert [r.identifier for r in find_traces(patients, texts).collect()] == ["bo@b.example"]


def test_identifiers_of_odd_texts(spark):
    """Invented texts. Addresses are found without a pattern, so the phone detector's is the only one that looks for all matches."""
    texts = {
        "a@b@c": ["a@b", "b@c"], "@": ["@"], "@@": ["@"], "é.x@Y.example.-é": [".x@y.example"], "ÄB_c+d@e_f": ["b_c+d@e"], "x@\ny": ["x@"],
        "x @ y": ["@"], "555-0143 (212) 555-0143": ["2125550143"], "1 212 555 0143": ["2125550143"], "2125550143": [], "12345678": [],
        "555-0143212-555-0143": ["5550143212"], "212é555é0143": ["2125550143"], "": [], None: []}
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    found = rows.select("n", text_identifiers("text").alias("found"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    by_text = [[] for _ in texts]
    for r in found.collect():
        by_text[r.n].append(r.found.identifier)
    assert dict(zip(texts, by_text, strict=True)) == texts
