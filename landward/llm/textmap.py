"""Run a numpy function over the whole texts of a table, a few megabytes at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PIECE_BYTES = 2 << 20
_TEXT = "__text"


def fresh_columns(df: DataFrame, new: T.StructType, keep: list[str] | None) -> list[str]:
    """The columns of df to carry along: those asked for, less any that a new column replaces."""
    made = {f.name.lower() for f in new.fields}
    return [c for c in (df.columns if keep is None else keep) if c.lower() not in made]


def pieces(batch: pa.RecordBatch, text: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about `limit` bytes; a longer text stands alone."""
    lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(block)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts end to end, and where each text starts and ends.

    A null text is empty.
    """
    column = pa.compute.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(edges[-1] - edges[0])
    if data is None or size == 0:
        return np.zeros(0, np.uint8), edges - edges[0]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], list], new: T.StructType,
              keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add columns computed from each row's text, without a shuffle.

    `compute` takes an Arrow array of texts (nulls included) and returns one array per
    field of `new`. `keep` names the columns to carry along, all of them by default; a
    column of docs that has the name of a new one is replaced.
    """
    kept = fresh_columns(docs, new, keep)
    source = docs.select(*[F.col(f"`{c}`") for c in kept],
                         F.col(f"`{text}`").cast("string").alias(_TEXT))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])
    arrow = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, len(kept)):
                made = compute(piece.column(len(kept)))
                made = [a if isinstance(a, pa.Array) else pa.array(a, f.type)
                        for a, f in zip(made, list(arrow)[len(kept):], strict=True)]
                yield pa.RecordBatch.from_arrays([*piece.columns[:len(kept)], *made],
                                                 names=schema.names)

    return source.mapInArrow(work, schema)


def task_count(rows: int, each: int) -> int:
    """How many groups of about `each` rows hold `rows` rows."""
    return max(1, math.ceil(rows / each))
