"""Pack tokenised documents into sequences of one length by the sum-of-squares rule."""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landward.llm.staging import stage
from landward.llm.textmap import task_count

#: How the tokenizer family of the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space (of Unicode, as SPLIT has it) in runs that its last part but one can't take.
LONG_SPACE = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{500000,}")
#: Texts tokenised at once.
ROWS = 256
#: Tokens in unfilled sequences that one task packs together.
TOGETHER = 1 << 24
#: Share of a sequence that must be free for it to count as unfilled.
ROOM = 1 / 32

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("length", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


@lru_cache(maxsize=2)
def encoder(ranks: bytes, control: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """A byte-level tokenizer from the content of a rank file and the control strings with their ids."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(control))


def token_ids(tokens: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a whole text. Very long white space is one piece of SPLIT, without its last character before a word."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        alone = run.end() == len(text) or text.startswith(tuple(tokens.special_tokens_set), run.end())
        end = run.end() if alone else run.end() - 1
        ids += tokens.encode(text[at:run.start()], allowed_special="all") + tokens._encode_single_piece(text[run.start():end])
        at = end
    return ids + tokens.encode(text[at:], allowed_special="all")


class SumOfSquares:
    """Open sequences by the room left in them; sizes are placed one at a time.

    A size goes where the sum over all gaps of the squared number of open sequences with
    that gap becomes smallest. That keeps every gap scarce, so that later sizes find a
    sequence they fill exactly. Memory depends on the open sequences only.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of `size` tokens, 1 to the capacity."""
        counts, capacity = self.counts, self.capacity
        if size == capacity:
            gap = capacity
        else:
            # Moving a sequence from gap g to g - size changes the sum by
            # 2 * (counts[g - size] - counts[g] + 1); a full sequence counts no more.
            change = 2 * (counts[:capacity - size + 1] - counts[size:] + 1)
            change[0] = 1 - 2 * counts[size]
            change[-1] = 2 * counts[capacity - size] + 1  # a new sequence
            change[:-1][counts[size:-1] == 0] = np.iinfo(np.int64).max
            gap = int(change.argmin()) + size
        if gap == capacity:
            sequence, self.next_id = self.next_id, self.next_id + 1
        else:
            sequence = self.open[gap].pop()
            counts[gap] -= 1
        if gap > size:
            self.open[gap - size].append(sequence)
            counts[gap - size] += 1
        return sequence, capacity - gap


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if needed."""
    first = length % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


class Packer:
    """Sequences under construction, with their rows; memory holds the open ones only."""

    def __init__(self, capacity: int, first_id: int):
        self.bins = SumOfSquares(capacity, first_id)
        self.rows: dict[int, list[tuple]] = {}

    def add(self, row: tuple, length: int) -> list[tuple]:
        """Place a piece; return the rows of its sequence, with their places, once that is full."""
        sequence, offset = self.bins.place(length)
        self.rows.setdefault(sequence, []).append((*row, length, sequence, offset))
        return self.rows.pop(sequence) if offset + length == self.bins.capacity else []

    def finish(self) -> list[tuple]:
        """The rows of all open sequences, packed again from long to short while that saves any."""
        done = []
        while True:
            left = sorted((row for rows in self.rows.values() for row in rows), key=lambda row: -row[-3])
            again = Packer(self.bins.capacity, self.bins.next_id)
            full = [row for item in left for row in again.add(item[:-3], item[-3])]
            if again.bins.next_id - self.bins.next_id >= len(self.rows):
                return done + left
            done += full
            self.bins, self.rows = again.bins, again.rows


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0,
                   key: str = "doc_id", text: str = "text", control: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document: its place in a sequence and its token ids.

    Every document becomes its tokens and `end_id`; one without text is `end_id` alone.
    A string of `control` inside a text becomes its one id.
    Only documents longer than `capacity` are cut. Each task packs what it reads; the
    sequences that tasks leave unfilled are few, and packed again together. `ids` holds
    little-endian unsigned 32-bit numbers; `start` counts the document's ids before the
    piece. Sequences are the rows of one sequence_id in the order of offset.
    """
    source = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def table(rows: list[tuple], full: bool) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([*[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                           pa.array([full] * len(rows), pa.bool_())], names=[*PIECES.names, "full"])

    strings = tuple(sorted((control or {}).items()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(ranks, strings)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, full = batch.slice(at, ROWS), []
                for doc, body in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.array([*token_ids(tokens, body or ""), end_id], "<u4")
                    for number, (start, length) in enumerate(cut(len(ids), capacity)):
                        full += packer.add((doc, number, start, ids[start:start + length].tobytes()), length)
                yield table(full, True)
        rest = packer.finish()
        filled = Counter()
        for *_, length, sequence, _ in rest:
            filled[sequence] += length
        done = {sequence for sequence, length in filled.items() if length > (1 - ROOM) * capacity}
        yield table([row for row in rest if row[5] in done], True)
        yield table([row for row in rest if row[5] not in done], False)

    def pack_again(run: tuple, left: pa.Table) -> pa.Table:
        packer = Packer(capacity, (1 << 62) + (run[0].as_py() << 40))
        rows = sorted(zip(*[column.to_pylist() for column in left.columns], strict=True), key=lambda row: (-row[4], row[0] or 0, row[1]))
        full = [row for item in rows for row in packer.add(item[:4], item[4])]
        return pa.Table.from_batches([table(full + packer.finish(), True)])

    kind = T.StructType([*PIECES.fields, T.StructField("full", T.BooleanType())])
    packed = stage(source.mapInArrow(work, kind), "packed")
    left = packed.filter("not full")
    runs = task_count(left.agg(F.sum("length")).first()[0] or 0, TOGETHER)
    again = left.groupBy(F.pmod(F.shiftright("sequence_id", 40), F.lit(runs))).applyInArrow(pack_again, kind)
    return packed.filter("full").unionByName(again).drop("full")
