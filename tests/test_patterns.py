"""The six detectors: golden lists, documented quirks, and the search forms."""

from __future__ import annotations

import random
import time

import duckdb
from pyspark.sql import functions as F

from landward.functions import patterns as P
from landward.operators import matches

# Made-up sentences for the test, built around one value for each branch of the detectors'
# grammars; every contact detail is invented.
EXPECTED = {
    "times": ["07:05", "11:59 Pm", "23:08"],
    "ips": ["10.20.30.40", "8.8.255.0"],
    "phones": ["(555) 010-4477", "555-0199", "1-555 010 0000"],
    "links": ["http://docs.example.org/a_(b)", "www7.example.net", "wiki.example.io/page"],
    "dates": ["3rd of Mar. 2019", "Oct. 21, 1999", "5/6/2020"],
    "emails": ["front-desk@clinic.example", "x+y@a1.b2"],
}
GOLDEN = ("Ring {0[phones][0]}, {0[phones][1]} or {0[phones][2]}; {0[times][0]}, {0[times][1]}, not {0[times][2]}. "
          "Read {0[links][0]}, {0[links][1]} and {0[links][2]}. Since {0[dates][0]}, {0[dates][1]}, {0[dates][2]}: "
          "{0[emails][0]}, {0[emails][1]}. Hosts {0[ips][0]} and {0[ips][1]}.").format(EXPECTED)


def _wide(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, text string")
    return {r["id"]: r.asDict() for r in matches.matches_wide(df, "id", "text").collect()}


def test_golden_lists(spark):
    got = _wide(spark, [(1, GOLDEN), (2, None), (3, "")])
    for kind, want in EXPECTED.items():
        assert got[1][kind] == want, kind
        assert got[2][kind] == [] and got[3][kind] == []


def test_quirks(spark):
    rows = [
        (1, "999.1.1.1"),                 # no word boundary: 99.1.1.1
        (2, "ann.lee@x.com"),             # dotted local part keeps its last piece
        (3, "A@X.COM a@mail.my-site.com"),  # upper case misses; hyphen ends the match
        (4, "9 January 2012"),            # short month tried first
        (5, "2024-01-02"),                # ISO date read as 24-01-02
        (6, "17:45:10"),                  # seconds never part of a match
        (7, "id 1234567 here"),           # any seven digits are a phone
        (8, "example.com and www2.site.org/x"),
    ]
    got = _wide(spark, rows)
    assert got[1]["ips"] == ["99.1.1.1"]
    assert got[2]["emails"] == ["lee@x.com"]
    assert got[3]["emails"] == ["a@mail.my"]
    assert got[4]["dates"] == ["9 Jan"]
    assert got[5]["dates"] == ["24-01-02"]
    assert got[6]["times"] == ["17:45"]
    assert got[7]["phones"] == ["1234567"]
    assert got[8]["links"] == ["www2.site.org/x"]


def _hostile_texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    pieces = ["x", "xx", "a.b", "@", "ab@cd.ef", "-", "!", "(", ")", " ", "/", "www.", "http://",
              "q.com/", "123", "4567", "(555)", "  ", "é", "漢字", ".", ",", "9", ":", "12:30",
              "pm", "Jan", " 5 ", "a/b", "x.co/", "((", "))", "'", "\"", "~", "+1"]
    out = []
    for _ in range(n):
        out.append("".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 12))))
    # long runs that make the verbatim forms quadratic, kept short enough to finish
    out += ["x" * 2000 + "@a.b", "!" * 1000 + "5551234", "a" * 1000 + ".com/" + "b" * 10,
            "zz-" * 500 + "q@w.e", "x.com/" + "!" * 8 + " "]
    return out


def test_search_forms_match_verbatim_patterns(spark):
    """The faster search forms find exactly what the verbatim patterns find (Java regex)."""
    texts = _hostile_texts(7, 400)
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, t string")
    checks = []
    for kind in ("email", "link", "phone"):
        verbatim = F.regexp_extract_all("t", F.lit(P.PATTERNS[kind]), 0)
        search = F.regexp_extract_all("t", F.lit(P.SEARCH_PATTERNS[kind]), 0)
        checks.append(F.count_if(verbatim != search).alias(kind))
        checks.append(F.count_if(F.col("t").rlike(P.PATTERNS[kind]) != F.col("t").rlike(
            P.SEARCH_PATTERNS[kind])).alias(kind + "_hit"))
    row = df.agg(*checks).collect()[0].asDict()
    assert all(v == 0 for v in row.values()), row


def test_a_text_has_a_match_exactly_if_the_pattern_finds_one(spark):
    rnd = random.Random(11)
    pieces = ["Jan", "may", "Sept.", "MARCH", "feb.", "of", "st", "th", "am", "PM", "1", "23", "31", "99", "256", "2024", "555", "/", "-", ".", ":",
              " ", "  ", ",", "(", ")", "@", "x", "é", "a1", "\n", "www.", "co", "10.2", ".255."]
    texts = _hostile_texts(8, 1000) + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 9))) for _ in range(20_000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.agg(*[F.count_if(F.col("t").rlike(P.PATTERNS[kind]) != F.col("t").rlike(P.PRESENCE_PATTERNS[kind])).alias(kind)
                     for kind in P.RATE_KINDS], *[F.count_if(P.has_match("t", kind)).alias(f"{kind}_hits") for kind in P.RATE_KINDS]).first().asDict()
    assert not any(found[kind] for kind in P.RATE_KINDS) and all(found[f"{kind}_hits"] for kind in P.RATE_KINDS), found


def test_hostile_links_cost_little(spark):
    texts = ["www.a" + "!" * 30_000, "www.a" + "(a)" * 30_000, "http://" + "(" * 30_000, "a.b/" + "(a" * 30_000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    start = time.monotonic()
    found = [r[0] for r in df.select(P.extract("t", "link")).collect()]
    assert [len(x) for x in found] == [0, 1, 0, 0] and found[1] == [texts[1]]
    assert time.monotonic() - start < 10


def test_long_addresses_are_found_whole(spark):
    texts = ["x@" + "a." * 300_000 + "b", "x@" + "a" * 600_000, "a@b." * 150_000, "x" * 600_000 + "@a.b"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(P.extract("t", "email")).collect()]
    assert [len(x) for x in found] == [1, 0, 75_000, 1] and found[0] == [texts[0]] and found[3] == [texts[3]]


def test_matches_agree_with_duckdb(spark, sf_mid):
    """IP, e-mail and time lists match DuckDB's regex engine on the clinical notes."""
    path = f"{sf_mid}/patient_notes.parquet"
    notes = spark.read.parquet(path)
    ours = {r["note_id"]: (r["ips"], r["emails"], r["times"])
            for r in matches.matches_wide(notes, "note_id", "note_text").collect()}
    con = duckdb.connect()
    sql = f"""SELECT note_id,
        coalesce(regexp_extract_all(note_text, '{P.IP_PATTERN}', 0), []),
        coalesce(regexp_extract_all(note_text, $${P.EMAIL_PATTERN}$$, 0), []),
        coalesce(regexp_extract_all(note_text, '{P.TIME_PATTERN}', 0), [])
        FROM '{path}'"""
    theirs = {r[0]: (list(r[1]), list(r[2]), list(r[3])) for r in con.execute(sql).fetchall()}
    assert ours.keys() == theirs.keys()
    bad = [k for k in ours if tuple(ours[k]) != theirs[k]]
    assert len(bad) == 0, bad[:3]


def test_long_form_and_top_values(spark):
    df = spark.createDataFrame([(1, GOLDEN), (2, "host 10.0.0.1 and 10.0.0.1"), (3, None)],
                               "note_id bigint, note_text string")
    long = matches.matches_long(df, "note_id", "note_text")
    rows = {(r.note_id, r.kind, r.position): r.match for r in long.collect()}
    assert rows[(2, "ip", 1)] == "10.0.0.1" and rows[(2, "ip", 2)] == "10.0.0.1"
    assert rows[(1, "phone", 2)] == EXPECTED["phones"][1]
    assert not any(k[0] == 3 for k in rows)
    top = {(r.kind, r.rank): (r.match, r.occurrences, r.notes)
           for r in matches.top_values(long, "note_id").collect()}
    assert top[("ip", 1)] == ("10.0.0.1", 2, 1)
    assert top[("ip", 2)] == ("10.20.30.40", 1, 1)
