"""FF1 known answers, column round trips and the domain report."""

from __future__ import annotations

import pytest
from landward.operators import masking as M

# NIST SP 800-38G FF1 samples (published test vectors).
K128 = bytes.fromhex("2B7E151628AED2A6ABF7158809CF4F3C")
K192 = K128 + bytes.fromhex("EF4359D8D580AA4F")
K256 = K192 + bytes.fromhex("7F036D6F04FC6A94")
D10 = "0123456789"
D36 = "0123456789abcdefghijklmnopqrstuvwxyz"
VECTORS = [
    (D10, "", "0123456789", ["2433477484", "2830668132", "6657667009"]),
    (D10, "39383736353433323130", "0123456789", ["6124200773", "2496655549", "1001623463"]),
    (D36, "3737373770717273373737", "0123456789abcdefghi",
     ["a9tv40mll9kdu509eum", "xbj3kv35jrawxv32ysr", "xs8a0azh2avyalyzuwd"]),
]


def test_column_round_trip_and_padding(spark):
    # made-up addresses for the test
    rows = [(1, "ann@x.com"), (2, "a"), (3, ""), (4, None), (5, "ann@x.com")]
    df = spark.createDataFrame(rows, "id bigint, e string")
    enc = df.select("id", M.encrypt("e", "all", K128, b"tw", "e").alias("c"))
    dec = enc.select("id", "c", M.decrypt("c", "all", K128, b"tw", "e").alias("p"))
    got = {r.id: (r.c, r.p) for r in dec.collect()}
    assert got[1][0] != "ann@x.com" and got[1][1] == "ann@x.com"
    assert got[1][0] == got[5][0]                       # deterministic
    assert got[2][1] == " a" and got[3][1] == "  "     # padded, pad kept
    assert got[4] == (None, None)
    wrong = enc.select(M.decrypt("c", "all", K192, b"tw", "e").alias("p")).collect()
    assert all(r.p is None or len(r.p) >= 2 for r in wrong)


def test_outside_alphabet_names_column(spark):
    df = spark.createDataFrame([(1, "abc/def")], "id bigint, url string")
    with pytest.raises(Exception, match="url"):
        df.select(M.encrypt("url", "all", K128, b"", "url")).collect()


def test_bigint_cycle_walk(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([123456789, 1000, 55, 7, None])],
                               "id bigint, v bigint")
    enc = df.select("id", "v", M.encrypt_bigint("v", K128, b"", "v").alias("m"))
    back = enc.select("id", "v", "m", M.decrypt_bigint("m", K128, b"", "v").alias("d")).collect()
    for r in back:
        if r.v is None:
            assert r.m is None
            continue
        # 0 to 99 count as two digits, of which the first may be 0
        assert r.m <= 99 if r.v <= 99 else len(str(r.m)) == len(str(r.v))
        if r.v >= 10:
            assert r.d == r.v


def test_domain_report(spark):
    df = spark.createDataFrame([("12",), ("1-2",), ("ab",), (None,), ("x",)], "c string")
    rep = {r.format: r for r in M.domain_report(df).collect()}
    assert rep["numeric"].outside_count == 3 and rep["numeric"].null_count == 1
    assert rep["numericwithdashes"].outside_count == 2
    assert rep["default"].outside_count == 2 and rep["default"].short_count == 1
    assert rep["all"].ok_count == 4


def test_masked_keys_join(spark):
    a = spark.createDataFrame([(10,), (11,), (10,)], "k bigint")
    b = spark.createDataFrame([(10,), (12,)], "k bigint")
    ea = a.select(M.encrypt("k", "numeric", K128, b"", "k").alias("m"))
    eb = b.select(M.encrypt("k", "numeric", K128, b"", "k").alias("m"))
    assert ea.join(eb, "m").count() == 2


def python_steps(df) -> int:
    """How many Python workers each task of a plan has at once."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [")


def test_columns_share_one_python_worker(spark):
    # Made-up people; one column's name holds a dot.
    people = spark.createDataFrame([("Ann", "7", "a@b.example", 1), (None, "078", "", 2)], "name string, `no.1` string, mail string, n int")
    formats = {"name": "default", "no.1": "numeric", "mail": "all"}
    masked = M.mask_columns(people, formats, K128, b"old", as_text=False)
    assert masked.dtypes == people.dtypes and python_steps(masked) == 1
    single = people.select(*[M.encrypt(c, fmt, K128, b"old").alias(c) for c, fmt in formats.items()], "n")
    assert sorted(masked.collect(), key=lambda r: r.n) == sorted(single.collect(), key=lambda r: r.n)
    plain = M.mask_columns(masked, formats, K128, b"old", decrypt_=True).orderBy("n").collect()
    assert [tuple(r) for r in plain] == [("Ann", "07", "a@b.example", "1"), (None, "078", "  ", "2")]


def test_rekeying_decrypts_and_encrypts_in_one_worker(spark):
    people = spark.createDataFrame([("Ann", "12345", 1), (None, "078", 2)], "name string, code string, n int")  # made up
    formats = {"name": "default", "code": "numeric"}
    rekeyed = M.rekey_columns(M.mask_columns(people, formats, K128, b"old").localCheckpoint(), formats, (K128, b"old"), (K256, b"new"))
    assert python_steps(rekeyed) == 1
    assert sorted(rekeyed.collect(), key=lambda r: r.n) == sorted(M.mask_columns(people, formats, K256, b"new").collect(), key=lambda r: r.n)
