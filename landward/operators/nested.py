"""Finding and masking personal data inside structs and lists, value by value.

A leaf is a value that holds no named fields: a plain value, or a map. Its path is the names of
the fields from the top, joined by dots; lists on the way add nothing to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from landward.functions.ff1 import FF1, Alphabet
from landward.functions.patterns import RATE_KINDS, has_match
from landward.operators import records
from landward.operators.columns import col

VALUES = "path string, value string"


def _text(value: Column, kind: T.DataType) -> Column:
    return F.to_json(value) if isinstance(kind, T.MapType) else value.cast("string")


def leaf_values(value: Column, kind: T.DataType, path: str = "") -> dict[str, Column]:
    """For each leaf under a value, all that it holds there in order, as an array of texts.

    A null struct holds null in each of its leaves, and a null list holds nothing.
    """
    if isinstance(kind, T.StructType):
        return {name: found for field in kind.fields for name, found in leaf_values(
            value.getField(field.name), field.dataType, f"{path}.{field.name}" if path else field.name).items()}
    if isinstance(kind, T.ArrayType):
        def held(name: str) -> Column:
            lists = F.transform(value, lambda item: leaf_values(item, kind.elementType, path)[name])
            return F.coalesce(F.flatten(lists), F.array().cast("array<string>"))

        return {name: held(name) for name in leaf_values(F.lit(None).cast(kind.elementType), kind.elementType, path)}
    return {path: F.array(_text(value, kind))}


def all_values(df: DataFrame) -> DataFrame:
    """(path, value) for every value of every leaf of a table, nulls included."""
    found = {name: values for field in df.schema.fields for name, values in leaf_values(
        col(field.name), field.dataType, field.name).items()}
    return (df.select(F.explode(F.array(*[F.struct(F.lit(path).alias("path"), values.alias("values"))
                                          for path, values in found.items()])).alias("leaf"))
            .select("leaf.path", F.explode("leaf.values").alias("value")))


def score_leaves(df: DataFrame, threshold: float = 0.35) -> DataFrame:
    """(path, value_count, max_rate, pii_flag): the values of each leaf and the greatest share that a detector finds.

    A null counts as a value without a match. A leaf without any value at all is not listed.
    """
    hits = [F.count_if(has_match("value", kind)) for kind in RATE_KINDS]
    rate = F.greatest(*hits) / F.count("*")
    return all_values(df).groupBy("path").agg(F.count("value").alias("value_count"), rate.alias("max_rate"),
                                              (rate >= threshold).alias("pii_flag"))


def fit_leaves(df: DataFrame, paths: list[str]) -> dict[str, str]:
    """For each of some leaves the symbols of the narrowest format that holds its values."""
    rows = records.fit_formats(all_values(df).filter(F.col("path").isin(paths)), ["path"]).collect()
    return {row.path: row.alphabet for row in rows}


def _as_text(kind: T.DataType, paths: set[str], path: str) -> T.DataType:
    """A type with text in place of some leaves."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType, paths, f"{path}.{f.name}" if path else f.name), f.nullable)
                             for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_text(kind.elementType, paths, path), kind.containsNull)
    return T.StringType() if path in paths else kind


def _change(values: pa.Array, kind: T.DataType, path: str, change: dict[str, Callable[[pa.Array], pa.Array]]) -> pa.Array:
    """The same nested values with each leaf in `change` passed through its function."""
    if isinstance(kind, T.StructType):
        parts = [_change(part, f.dataType, f"{path}.{f.name}" if path else f.name, change)
                 for part, f in zip(values.flatten(), kind.fields, strict=True)]
        return pa.StructArray.from_arrays(parts, fields=list(to_arrow_type(kind)), mask=values.is_null())
    if isinstance(kind, T.ArrayType):
        return pa.ListArray.from_arrays(values.offsets, _change(values.values, kind.elementType, path, change),
                                        type=to_arrow_type(kind), mask=values.is_null())
    return change[path](values) if path in change else values


def mask_leaves(df: DataFrame, alphabets: dict[str, str], key: bytes, tweak: bytes, decrypt: bool = False) -> DataFrame:
    """(was, now): each row as a struct, before and after encrypting the leaves in `alphabets`.

    Encrypted leaves become text, values of fewer than two characters padded. Lists keep their
    order and everything else its type and nulls. With `decrypt`, the leaves are decrypted.
    """
    key, tweak, paths = bytes(key), bytes(tweak), set(alphabets)
    whole = F.struct(*[col(name) for name in df.columns])
    if any(isinstance(field.dataType, T.MapType) and field.name in paths for field in df.schema.fields):
        raise ValueError("maps cannot be encrypted")
    kind = _as_text(df.schema, paths, "")
    rows = df.select(whole.alias("was"), whole.cast(kind).alias("now"))

    def cipher(symbols: str) -> Callable[[pa.Array], pa.Array]:
        ff1, pad = FF1(key, tweak, Alphabet(symbols)), " " if " " in symbols else "0"

        def run(values: pa.Array) -> pa.Array:
            coded = values.dictionary_encode()
            texts = coded.dictionary.to_pylist()
            done = ff1.decrypt(texts) if decrypt else ff1.encrypt([text.rjust(2, pad) for text in texts])
            return pa.array(done, pa.string()).take(coded.indices)
        return run

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = {path: cipher(symbols) for path, symbols in alphabets.items()}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _change(batch.column(1), kind, "", change)], names=["was", "now"])

    return rows.mapInArrow(work, rows.schema)


def changed_values(masked: DataFrame) -> DataFrame:
    """(path, changed_count): how many values of each leaf differ, as text, between `was` and `now`."""
    before = leaf_values(F.col("was"), masked.schema["was"].dataType)
    after = leaf_values(F.col("now"), masked.schema["now"].dataType)
    differs = [F.sum(F.size(F.filter(F.zip_with(before[path], after[path], lambda a, b: ~a.eqNullSafe(b)), lambda d: d)))
               .alias(f"n{n}") for n, path in enumerate(before)]
    counts = [F.struct(F.lit(path).alias("path"), F.coalesce(f"n{n}", F.lit(0)).alias("changed_count"))
              for n, path in enumerate(before)]
    return masked.agg(*differs).select(F.inline(F.array(*counts)))
