"""Format-preserving masking of columns with FF1.

Encryption and decryption run as iterator pandas UDFs: Arrow batches reach a Python
worker, which builds the cipher once per task and encrypts a whole batch per call
(equal values within a batch are encrypted once). A table's columns share one worker. Everything around the cipher
(casts, padding, domain checks, projections) is built-in Spark expressions.

Masking is deterministic: one key and tweak give equal ciphertexts for equal values,
so masked keys still join, and frequencies are visible. Short values are padded
before encryption and the pad is not removed by decryption.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landward.functions.ff1 import FF1, FORMAT_ALPHABETS, Alphabet, format_name, pad_symbol
from landward.operators.columns import col, quote

BIGINT_MAX = 2 ** 63 - 1
# Named formats from narrow to wide.
FORMAT_ORDER = ("numeric", "numericwithdashes", "default", "all")


@dataclass(frozen=True)
class Format:
    """A format and its alphabet. `extended` holds the symbols of `all` and any others a column needs."""

    name: str
    alphabet: str

    @staticmethod
    def of(fmt: Format | str) -> Format:
        """The format of a given name; unknown names mean `default`."""
        return fmt if isinstance(fmt, Format) else Format(format_name(fmt), FORMAT_ALPHABETS[format_name(fmt)])


def pad_short(c: Column, fmt: Format | str) -> Column:
    """Left-pad values of 0 or 1 characters to 2 (`0` for digit formats, a space otherwise)."""
    return F.when(F.length(c) < 2, F.lpad(c, 2, pad_symbol(Format.of(fmt).name))).otherwise(c)


def _outside_re(symbols: str):
    return re.compile("[^" + "".join(re.escape(ch) for ch in symbols) + "]")


class _Cipher:
    """FF1 for batches of one column's values. It refuses a bad key, tweak or domain when it is made."""

    def __init__(self, key: bytes, tweak: bytes, symbols: str, label: str, column: str, decrypt: bool,
                 min_length: int = 2, max_length: int = 2 ** 31 - 1):
        self.ff1 = FF1(bytes(key), bytes(tweak), Alphabet(symbols), min_length, max_length)
        self.outside, self.label, self.column, self.decrypt = _outside_re(symbols), label, column, decrypt

    def __call__(self, s: pd.Series) -> pd.Series:
        present = s.notna().to_numpy()
        codes, uniques = pd.factorize(s[present])
        texts = [str(v) for v in uniques]
        for t in texts:
            if self.outside.search(t):
                raise ValueError(f"column {self.column!r}: a value holds a symbol outside "
                                 f"the '{self.label}' alphabet")
            if not self.ff1.min_length <= len(t) <= self.ff1.max_length:
                raise ValueError(f"column {self.column!r}: a value's length is outside "
                                 f"{self.ff1.min_length}..{self.ff1.max_length}")
        done = self.ff1.decrypt(texts) if self.decrypt else self.ff1.encrypt(texts)
        out = pd.Series([None] * len(s), dtype=object)
        if len(texts):
            out[present] = [done[k] for k in codes]
        return out


def _cipher_udf(*domain):
    """A function of one column; `domain` is what `_Cipher` takes."""
    _Cipher(*domain)  # validates on the Spark driver, before any row is read

    @F.pandas_udf(StringType())
    def cipher(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        run = _Cipher(*domain)
        for s in batches:
            yield run(s)

    return cipher


def _columns_udf(steps: list[list[tuple]]):
    """A function of a struct with a text for each column; each goes through the ciphers that `steps` has for it."""
    for domain in (domain for column in steps for domain in column):
        _Cipher(*domain)

    @F.pandas_udf(", ".join(f"c{n} string" for n in range(len(steps))))
    def cipher(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = [[_Cipher(*domain) for domain in column] for column in steps]
        for cells in batches:
            done = {}
            for n, column in enumerate(runs):
                values = cells[f"c{n}"]
                for run in column:
                    values = run(values)
                done[f"c{n}"] = values
            yield pd.DataFrame(done)

    return cipher


def encrypt(c: Column | str, fmt: Format | str, key: bytes, tweak: bytes, name: str | None = None) -> Column:
    """Encrypt a column with a format or the name of one (numeric, numericwithdashes, all, default).

    The value is cast to text and short values are padded; NULL stays NULL. Unknown
    format names use `default`.
    """
    fmt = Format.of(fmt)
    name = name or (c if isinstance(c, str) else "value")
    text = (col(c) if isinstance(c, str) else c).cast("string")
    udf = _cipher_udf(key, tweak, fmt.alphabet, fmt.name, name, False)
    return udf(pad_short(text, fmt))


def decrypt(c: Column | str, fmt: Format | str, key: bytes, tweak: bytes, name: str | None = None) -> Column:
    """Invert `encrypt`; the result is the padded plaintext."""
    fmt = Format.of(fmt)
    name = name or (c if isinstance(c, str) else "value")
    text = (col(c) if isinstance(c, str) else c).cast("string")
    return _cipher_udf(key, tweak, fmt.alphabet, fmt.name, name, True)(text)


def encrypt_custom(c: Column | str, alphabet: str, min_length: int, max_length: int,
                   key: bytes, tweak: bytes, decrypt_: bool = False, name: str | None = None) -> Column:
    """FF1 over a caller-given alphabet and length range; values outside either fail the job."""
    name = name or (c if isinstance(c, str) else "value")
    text = (col(c) if isinstance(c, str) else c).cast("string")
    return _cipher_udf(key, tweak, alphabet, "custom", name, decrypt_, min_length, max_length)(text)


def _walk_udf(key: bytes, tweak: bytes, column: str, decrypt_: bool):
    key, tweak = bytes(key), bytes(tweak)
    symbols = FORMAT_ALPHABETS["numeric"]
    FF1(key, tweak, Alphabet(symbols))

    # Numbers travel as text: beside a NULL, pandas would hold them as floats and lose digits.
    @F.pandas_udf(StringType())
    def walk(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ff1 = FF1(key, tweak, Alphabet(symbols))
        step = ff1.decrypt if decrypt_ else ff1.encrypt
        for s in batches:
            present = s.notna().to_numpy()
            codes, uniques = pd.factorize(s[present])
            texts = [v.zfill(2) for v in uniques]
            if any(t[0] == "-" for t in texts):
                raise ValueError(f"column {column!r}: negative numbers cannot be encrypted")
            current = step(texts)

            def unfit(k: int) -> bool:
                # Two digits stand for 0 to 99, whatever the first is, so they never walk on.
                return len(current[k]) > 2 and (current[k][0] == "0" or int(current[k]) > BIGINT_MAX)

            pending = [k for k in range(len(current)) if unfit(k)]
            while pending:
                for k, t in zip(pending, step([current[k] for k in pending]), strict=True):
                    current[k] = t
                pending = [k for k in pending if unfit(k)]
            out = pd.Series([None] * len(s), dtype=object)
            if len(texts):
                out[present] = [current[k] for k in codes]
            yield out

    return walk


def encrypt_bigint(c: Column | str, key: bytes, tweak: bytes, name: str | None = None) -> Column:
    """Encrypt a non-negative bigint to a bigint of the same digit count (cycle walking).

    The digits (padded to two) are encrypted with the numeric format and re-encrypted
    while the result starts with 0 or exceeds the bigint range, so the result is a
    valid bigint and `decrypt_bigint` walks back.
    """
    name = name or (c if isinstance(c, str) else "value")
    text = (col(c) if isinstance(c, str) else c).cast("bigint").cast("string")
    return _walk_udf(key, tweak, name, False)(text).cast("bigint")


def decrypt_bigint(c: Column | str, key: bytes, tweak: bytes, name: str | None = None) -> Column:
    """Invert `encrypt_bigint` by decrypting until the value has no leading zero."""
    name = name or (c if isinstance(c, str) else "value")
    text = (col(c) if isinstance(c, str) else c).cast("bigint").cast("string")
    return _walk_udf(key, tweak, name, True)(text).cast("bigint")


def _recode(df: DataFrame, formats: dict[str, Format | str], passes: list[tuple[bytes, bytes, bool]], as_text: bool) -> DataFrame:
    """df with the columns in `formats` put through passes of (key, tweak, whether to decrypt).

    One Python worker of a task handles all columns and passes, so memory doesn't grow with them.
    """
    missing = [c for c in formats if c not in df.columns]
    if missing:
        raise ValueError(f"flagged columns missing from the table: {missing}")
    others = {c: col(c).cast("string").alias(c) if as_text else col(c) for c in df.columns if c not in formats}
    if not formats:
        return df.select(*others.values())
    domains = {c: Format.of(fmt) for c, fmt in formats.items()}
    steps = [[(key, tweak, fmt.alphabet, fmt.name, c, decrypt_) for key, tweak, decrypt_ in passes] for c, fmt in domains.items()]
    texts = [col(c).cast("string") if passes[0][2] else pad_short(col(c).cast("string"), fmt) for c, fmt in domains.items()]
    done = _columns_udf(steps)(F.struct(*[text.alias(f"c{n}") for n, text in enumerate(texts)]))
    place = {c: n for n, c in enumerate(domains)}
    cells = f"recoded {uuid.uuid4().hex}"  # no column of the table has this name
    return df.select(*others.values(), done.alias(cells)).select(*[
        col(cells)[f"c{place[c]}"].alias(c) if c in place else col(c) for c in df.columns])


def mask_columns(df: DataFrame, formats: dict[str, Format | str], key: bytes, tweak: bytes,
                 decrypt_: bool = False, as_text: bool = True) -> DataFrame:
    """Encrypt (or decrypt) the columns in `formats`, keeping every column and its order.

    With `as_text`, every output column is text (values as Spark renders them), so the
    output schema does not depend on the policy. A format naming a column the table
    lacks is an error. No join, no re-partitioning.
    """
    return _recode(df, formats, [(key, tweak, decrypt_)], as_text)


def rekey_columns(df: DataFrame, formats: dict[str, Format | str], old: tuple[bytes, bytes], new: tuple[bytes, bytes]) -> DataFrame:
    """Decrypt the columns in `formats` with the old key and tweak and encrypt them with the new ones.

    Plaintext exists only inside the Python worker.
    """
    return _recode(df, formats, [(*old, True), (*new, False)], as_text=False)


def domain_report(df: DataFrame, formats: tuple[str, ...] = ("numeric", "numericwithdashes",
                                                             "default", "all")) -> DataFrame:
    """For every column and format: rows, NULLs, short values and values the alphabet cannot hold.

    One aggregate over the table; the alphabet test is `translate` removing every
    alphabet symbol from the padded text and checking that nothing is left.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(df.columns):
        t = col(name).cast("string")
        aggs.append(F.count_if(t.isNull()).alias(f"null{i}"))
        aggs.append(F.count_if(F.length(t) < 2).alias(f"short{i}"))
        for j, fmt in enumerate(formats):
            left = F.translate(pad_short(t, fmt), FORMAT_ALPHABETS[fmt], "")
            aggs.append(F.count_if(F.length(left) > 0).alias(f"out{i}_{j}"))
    one = df.agg(*aggs)
    structs = []
    for i, name in enumerate(df.columns):
        for j, fmt in enumerate(formats):
            structs.append(F.struct(
                F.lit(name).alias("column_name"), F.lit(fmt).alias("format"),
                F.col("rows").alias("rows"), F.col(f"null{i}").alias("null_count"),
                F.col(f"short{i}").alias("short_count"), F.col(f"out{i}_{j}").alias("outside_count"),
                (F.col("rows") - F.col(f"null{i}") - F.col(f"out{i}_{j}")).alias("ok_count")))
    return one.select(F.inline(F.array(*structs)))


def fit_formats(df: DataFrame, wanted: dict[str, str]) -> dict[str, tuple[Format, bool]]:
    """For each column, a format that holds all its values, and whether that is the wanted one.

    `wanted` maps columns to the formats a policy names. A column keeps its format if that
    holds every character of its values; else it gets the narrowest named format that
    does, or `extended` with the column's own characters. One scan finds what fits, and a
    second one the characters of columns that no named format holds.
    """
    if not wanted:
        return {}
    report = domain_report(df.select(*[col(c) for c in wanted]), FORMAT_ORDER).collect()
    bad = {(r.column_name, r.format): r.outside_count for r in report}
    chosen = {}
    for c, fmt in wanted.items():
        policy = format_name(fmt)
        name = next((f for f in (policy, *FORMAT_ORDER) if bad[c, f] == 0), None)
        chosen[c] = (Format.of(name) if name else None, name == policy)
    wide = [c for c, (fmt, _) in chosen.items() if fmt is None]
    if wide:
        known = FORMAT_ALPHABETS["all"]
        others = df.select(*[F.array_distinct(F.split(F.translate(col(c).cast("string"), known, ""), "")).alias(f"c{n}")
                             for n, c in enumerate(wide)])
        found = None
        for n in range(len(wide)):
            part = others.select(F.lit(n).alias("n"), F.explode(f"c{n}").alias("x"))
            found = part if found is None else found.unionByName(part)
        extra: dict[int, list[str]] = {}
        for row in found.filter("x <> ''").distinct().collect():
            extra.setdefault(row.n, []).append(row.x)
        for n, c in enumerate(wide):
            chosen[c] = (Format("extended", known + "".join(sorted(extra[n]))), False)
    return chosen


__all__ = ["pad_short", "encrypt", "decrypt", "encrypt_custom", "encrypt_bigint", "decrypt_bigint",
           "mask_columns", "rekey_columns", "domain_report", "fit_formats", "Format", "quote"]
