"""The tree of shared beginnings of conversations, built from a sorted list by union-find.

Conversations are sorted by their turns over the whole cluster. In each partition the number of
turns that neighbours share are edges, which join conversations into components, longest first;
each join is a node where conversations part. What a partition's first or last conversation
begins with may go on next door: such nodes stay open, and are merged from run to run of
partitions until none is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.llm.staging import stage
from landward.llm.textmap import task_count

#: Turns that one task sorts and joins on average.
TASK_TURNS = 1 << 18
#: Partitions whose open nodes are merged at once.
FAN = 256

#: Bytes of a node's key, which stands for all turns up to it. The root's key is all zeros.
KEY = 16
ROOT = bytes(KEY)

NODE = ("key binary, parent_key binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, "
        "saved_tokens long, words long, parent_conv_id long, part long, first boolean, last boolean")
_NAMES = [field.split()[0] for field in NODE.split(", ")]
_TYPES = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    types = [_TYPES[field.split()[1]] for field in NODE.split(", ")]
    for at in range(0, len(rows), 1 << 16):
        columns = zip(*rows[at:at + (1 << 16)], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_NAMES)


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): each conversation's nodes from its first turn to its last, as keys end to end.

    `turns` has conv_id, turn, role and text. Turns are sorted by number, null first, then by role
    and a digest of the text; a null role or text is empty. `ids` lists conversations (conv_id)
    that may have no turns. `words` counts the words of each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct("turn", role.alias("role"), F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", said.alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                key, path = ROOT, []
                for digest in digests:
                    key = hashlib.blake2b(key + digest, digest_size=KEY).digest()
                    path.append(key)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), batch.column(2)],
                                             names=["conv_id", "path", "words"])

    return whole.select(F.col("conv_id").cast("long"), "said.digest", "said.words").mapInArrow(
        work, "conv_id long, path binary, words array<int>")


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common. A key stands for all turns before it, so halving finds it."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        half = (low + high + 1) // 2
        if a[(half - 1) * KEY:half * KEY] == b[(half - 1) * KEY:half * KEY]:
            low = half
        else:
            high = half - 1
    return low


class Component:
    """Conversations that share their first `depth` turns, and what is known of the nodes below that one."""

    __slots__ = ("row", "depth", "n", "low", "first", "last", "children", "leaves", "saved", "waiting")

    def __init__(self, row: int, depth: int, low: float, first: bool, last: bool):
        self.row, self.depth, self.n, self.low, self.first, self.last = row, depth, 1, low, first, last
        self.children = self.leaves = self.saved = 0
        self.waiting: list[int] = []  # finished nodes whose parent is this one


def _whole(low: float) -> int | None:
    return None if low == math.inf else low


def partition_forest(ids: list[int | None], paths: list[bytes], words: list[list[int]], part: int) -> list[tuple]:
    """The NODE rows of sorted conversations; those of nodes that may go on next door are open (first or last).

    An open node counts only what lies in this partition, and only finished nodes among its
    children, leaves and saved tokens.
    """
    size = len(ids)
    found: list[list] = []
    parts = [Component(n, len(paths[n]) // KEY, math.inf if ids[n] is None else ids[n], n == 0, n == size - 1)
             for n in range(size)]
    leader = list(range(size))

    def find(n: int) -> int:
        while leader[n] != n:
            leader[n] = n = leader[leader[n]]
        return n

    def finish(c: Component) -> None:
        """Write the component's node, and move up to the one before it."""
        path, d = paths[c.row], c.depth
        key = path[(d - 1) * KEY:d * KEY] if d else ROOT
        parent = None if d == 0 else path[(d - 2) * KEY:(d - 1) * KEY] if d > 1 else ROOT
        said = words[c.row][d - 1] if d else 0
        is_open = c.first or c.last
        if not is_open:
            c.leaves += c.children == 0
            c.saved += (c.n - 1) * said
            for n in c.waiting:
                found[n][1], found[n][9] = None, _whole(c.low)
        found.append([key, parent, d, c.n, _whole(c.low), c.children, c.leaves, c.saved, said, None, part, c.first, c.last])
        c.depth -= 1
        if is_open:
            c.children = c.leaves = c.saved = 0
            c.waiting = []
        else:
            c.children, c.waiting = 1, [len(found) - 1]

    shared = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False)], np.int64)
    for edge in np.argsort(-shared, kind="stable").tolist():
        a, b = find(edge), find(edge + 1)
        one, other = parts[a], parts[b]
        for c in (one, other):
            while c.depth > shared[edge]:
                finish(c)
        if one.n < other.n:
            a, b, one, other = b, a, other, one
        leader[b] = a
        one.n += other.n
        one.low = min(one.low, other.low)
        one.first, one.last = one.first or other.first, one.last or other.last
        one.children += other.children
        one.leaves += other.leaves
        one.saved += other.saved
        one.waiting += other.waiting
    top = parts[find(0)]
    while top.depth >= 0:
        finish(top)
    return [tuple(row) for row in found]


def merge_forests(rows: list[dict], last_level: bool) -> list[tuple]:
    """Merge the open nodes of neighbouring partitions; those inside the run of partitions are finished.

    On the last level nothing lies outside the run, so all are.
    """
    left, right = min(r["part"] for r in rows), max(r["part"] for r in rows)
    merged: dict[bytes, dict] = {}
    for row in rows:
        row["first"] = row["first"] and row["part"] == left and not last_level
        row["last"] = row["last"] and row["part"] == right and not last_level
        row["conv_id"] = math.inf if row["conv_id"] is None else row["conv_id"]
        node = merged.setdefault(row["key"], row)
        if node is not row:
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += row[name]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["first"], node["last"] = node["first"] or row["first"], node["last"] or row["last"]
    for node in sorted(merged.values(), key=lambda node: -node["depth"]):
        node["part"] = left // FAN
        if not (node["first"] or node["last"]):
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            if node["depth"]:
                parent = merged[node["parent_key"]]
                parent["n_children"] += 1
                parent["n_leaves"] += node["n_leaves"]
                parent["saved_tokens"] += node["saved_tokens"]
        node["conv_id"] = _whole(node["conv_id"])
    return [tuple(node[name] for name in _NAMES) for node in merged.values()]


def merge_level(pieces: DataFrame, last_level: bool) -> DataFrame:
    """`merge_forests` for each run of FAN partitions."""
    def merge(run: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_batches(merge_forests(run.to_pylist(), last_level))))

    return pieces.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(merge, NODE)


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row for each node: every distinct beginning of the conversations of `conversation_paths`.

    A node is named by its smallest conversation, conv_id, and its depth in turns; the root has
    depth 0. parent_conv_id names its parent, null for the root. n_convs counts the conversations
    that begin so, n_children its children, and n_leaves the nodes without children in its subtree,
    itself included. saved_tokens sums over the subtree the words of each node's last turn, once
    for each conversation after the first. `key` joins a node with the last key of a path. Without
    conversations there are no nodes.
    """
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0]
    count = task_count(size or 0, TASK_TURNS)
    # Equal conversations are told apart by their ids, so that many copies spread over tasks.
    placed = paths.repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, routes, words = [], [], []
        for batch in batches:
            for column, values in zip(batch.columns, (ids, routes, words), strict=True):
                values += column.to_pylist()
        if ids:
            yield from _batches(partition_forest(ids, routes, words, TaskContext.get().partitionId()))

    local = stage(placed.select("conv_id", "path", "words").mapInArrow(work, NODE), "forests")
    is_open = F.col("first") | F.col("last")
    pieces, done = local.filter(is_open), None
    count = (pieces.agg(F.max("part")).first()[0] or 0) + 1
    while done is None or count > 1:
        merged = stage(merge_level(pieces, last_level=count <= FAN), "open-nodes")
        closed = merged.filter(~is_open)
        done = closed if done is None else done.unionByName(closed)
        pieces, count = merged.filter(is_open), math.ceil(count / FAN)

    # A node whose parent was open knows only its key.
    named = done.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    nodes = local.filter(~is_open).unionByName(done)
    lost = nodes.filter("parent_key is not null").drop("parent_conv_id").join(named, "parent_key", "left")
    nodes = nodes.filter("parent_key is null").unionByName(lost.withColumnRenamed("named", "parent_conv_id"))
    return nodes.select("key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def end_digests(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256) for each node where conversations end: the digest of their ids in order, comma-joined.

    Ids stream through a task, so a node may have any number; a null id is empty and comes first.
    """
    last = F.when(F.length("path") == 0, F.lit(ROOT)).otherwise(F.substring("path", -KEY, KEY))
    ends = paths.select(last.alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, keys, found = None, None, [], []

        def flush() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())],
                                              names=["key", "ends_sha256"])
            keys.clear()
            found.clear()
            return made

        for batch in batches:
            for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                name = b"" if conv is None else str(conv).encode()
                if key != now:
                    if now is not None:
                        keys.append(now)
                        found.append(digest.hexdigest())
                    now, digest = key, hashlib.sha256(name)
                else:
                    digest.update(b"," + name)
            yield flush()
        if now is not None:
            keys.append(now)
            found.append(digest.hexdigest())
            yield flush()

    return ends.mapInArrow(work, "key binary, ends_sha256 string")
