"""Near-duplicate documents by SimHash fingerprints, compared exactly, tile against tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landward.llm.components import connected_components, local_roots
from landward.llm.staging import stage
from landward.llm.textmap import map_texts, task_count

SEED = 42
#: Fingerprints that one cell of the comparison may hold on average before it is split.
CELL_ROWS = 1 << 24
#: Fingerprints on the two sides of one numpy comparison.
TILE = (256, 4096)


def fingerprint(text: bytes, width: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Words are runs of bytes other than ASCII white space, with A to Z in lower case. A bit
    is set if it is set in over half the shingles' XXH64 hashes. A text of fewer words is
    one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    ends = starts + lengths - 1
    count = max(1, len(words) - width + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, width: int = 3, keep: list[str] | None = None) -> DataFrame:
    """docs with a column fingerprint (long); null texts count as empty."""
    def compute(texts: pa.Array) -> list:
        return [[fingerprint((t or "").encode(), width) for t in texts.to_pylist()]]
    return map_texts(docs, compute, T.StructType([T.StructField("fingerprint", T.LongType())]), keep)


def _quarters(values: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit quarter of each value."""
    return np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def tile_links(own: np.ndarray, near: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of links (a, b) that joins all values of `own` and `near` within `radius` bits.

    Values are sorted into tiles of equal population counts per quarter. Two tiles whose
    counts differ by more than the radius in all can't hold a pair and are skipped; the
    others are compared value by value.
    """
    values = np.unique(np.concatenate([own, near]))
    keys, tile_of = np.unique(_quarters(values), axis=0, return_inverse=True)
    order = np.argsort(tile_of, kind="stable")
    edges = np.searchsorted(tile_of[order], np.arange(len(keys) + 1))
    is_own = np.zeros(len(values), bool)
    is_own[np.searchsorted(values, own)] = True
    left, right, held = [], [], 0
    for k, key in enumerate(keys):
        mine = order[edges[k]:edges[k + 1]]
        mine = mine[is_own[mine]]
        if len(mine) == 0:
            continue
        close = np.flatnonzero(np.abs(keys - key).sum(axis=1) <= radius)
        others = np.concatenate([order[edges[c]:edges[c + 1]] for c in close])
        for i in range(0, len(mine), TILE[0]):
            for j in range(0, len(others), TILE[1]):
                a, b = mine[i:i + TILE[0]], others[j:j + TILE[1]]
                x, y = np.nonzero(np.bitwise_count(values[a][:, None] ^ values[b][None, :]) <= radius)
                x, y = a[x], b[y]
                apart = x != y
                left.append(x[apart])
                right.append(y[apart])
                held += len(left[-1])
                if held > 1 << 20:  # keep a forest of what was found so far
                    root = local_roots(len(values), np.concatenate(left), np.concatenate(right))
                    node = np.flatnonzero(root != np.arange(len(root)))
                    left, right, held = [node], [root[node]], 0
    if not left:
        return values[:0], values[:0]
    root = local_roots(len(values), np.concatenate(left), np.concatenate(right))
    node = np.flatnonzero(root != np.arange(len(root)))
    return values[node], values[root[node]]


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within `radius` bits.

    Fingerprints meet in cells keyed by the population counts of their two halves. Two
    values within the radius have halves whose counts differ by no more than it in all, so
    each value visits the few cells that far ahead of its own. Every near pair meets in
    exactly one cell, and a cell returns a forest, never all pairs.
    """
    distinct = stage(prints.select("fingerprint").distinct(), "fingerprints")
    blocks = task_count(distinct.count(), CELL_ROWS)
    steps = [(i, j) for i in range(radius + 1) for j in range(-radius, radius + 1)
             if i + abs(j) <= radius and (i > 0 or j >= 0)]
    visits = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])
    value = F.col("fingerprint")
    halves = distinct.select(value, F.bit_count(F.shiftrightunsigned(value, 32)).alias("high"),
                             F.bit_count(value.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
                             F.pmod(F.xxhash64(value), F.lit(blocks)).alias("block"))
    sent = halves.withColumn("step", F.explode(visits)).select(
        value, (F.col("step.i") == 0).__and__(F.col("step.j") == 0).alias("own"),
        (F.col("high") - F.col("step.i")).alias("high"), (F.col("low") - F.col("step.j")).alias("low"), "block")
    if blocks > 1:  # each block of a cell's own values meets each block of all its values
        every = F.sequence(F.lit(0), F.lit(blocks - 1))
        other = sent.select(value, F.lit(False).alias("own"), "high", "low", "block", F.explode(every).alias("with"))
        mine = sent.filter("own").select(value, "own", "high", "low", F.explode(every).alias("block"),
                                         F.col("block").alias("with"))
        sent = other.unionByName(mine)
    else:
        sent = sent.withColumn("with", F.lit(0))

    def compare(cell: pa.Table) -> pa.Table:
        values = cell.column("fingerprint").to_numpy().view(np.uint64)
        own = cell.column("own").to_numpy()
        a, b = tile_links(values[own], values[~own], radius) if own.any() else (values[:0], values[:0])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sent.groupBy("high", "low", "block", "with").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most `radius` bits are linked, and
    component_id is the smallest key that links reach, the document's own included.
    Empty and null texts have fingerprint zero and are linked like any other. A null key
    gets the component of its fingerprint.
    """
    prints = stage(add_fingerprints(docs.select(F.col(key), F.col("text")), width, keep=[key]), "prints")
    groups = connected_components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    classes = first.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("class"))
    smallest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "class").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
