"""Remove long passages that occur more than once anywhere in a corpus.

A passage counts from `length` bytes on. Each window of that length has an anchor: the
bytes in it with the least hash. Copies of a window have the same anchor at the same
place, so only texts around equal anchors need comparing. Neighbouring windows with one
anchor form a context. Most repeats are whole contexts that occur again; the digests show
those. The others, where a copy begins or ends, go to a run-length index: a Burrows-Wheeler
transform kept by its runs, with the text positions sampled at the runs' ends, from which
the length of the longest repeat at each position is read in text order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.llm.hashing import SpanHasher
from landward.llm.staging import stage
from landward.llm.textmap import pieces, task_count, text_bytes

#: Bytes of an anchor.
ANCHOR = 80
#: Contexts in one run-length index, on average.
INDEX_CONTEXTS = 8_000
#: Different contexts of one anchor that may share an index; windows of commoner anchors are compared by digest.
COMMON = 20_000
_PLACE = np.uint64((1 << 24) - 1)  # low bits of a hash that make room for a position

CONTEXTS = "key long, start long, windows long, anchor long, context long"
SPANS = "key long, start long, end long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def find_contexts(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text index, first window, number of windows, anchor and digest of each context.

    Long buffers are read in overlapping stretches, cut between windows; a context that a
    cut divides is found in two parts, alike in all of its copies or not, which only means
    that the index compares them.
    """
    digest = SpanHasher(data)
    stretch, found = int(_PLACE) - length, []
    for base in range(0, max(1, len(data) - length + 1), stretch):
        stop = min(len(data), base + stretch + length - 1)
        if stop - base < length:
            break
        places = np.arange(stop - base - ANCHOR + 1)
        grams = digest(base + places, base + places + ANCHOR)
        least = sliding_least((grams & ~_PLACE) | places.astype(np.uint64), length - ANCHOR + 1)
        anchor = (least & _PLACE).astype(np.int64)
        start = np.arange(len(anchor)) + base
        owner = np.searchsorted(edges, start, side="right") - 1
        inside = start + length <= edges[owner + 1]
        start, anchor, owner = start[inside], anchor[inside], owner[inside]
        if len(start) == 0:
            continue
        first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1)
                               | (np.diff(owner, prepend=-1) != 0))
        last = np.append(first[1:], len(start)) - 1
        found.append((owner[first], start[first] - edges[owner[first]], start[last] - start[first] + 1,
                      grams[anchor[first]], digest(start[first], start[last] + length)))
    if not found:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


class RunLengthIndex:
    """A run-compressed Burrows-Wheeler transform of some texts, with its sampled run ends."""

    def __init__(self, texts: list[bytes]):
        lengths = np.array([len(text) for text in texts])
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        symbols = self.data.astype(np.int64) + len(texts)
        symbols[self.starts + lengths] = np.arange(len(texts))  # every text ends in a symbol of its own
        order = suffix_order(symbols)
        before = symbols[order - 1]  # the transform
        ends = np.flatnonzero(np.diff(before)) + 1
        # Where two runs meet, the two suffixes there are sampled: (position, position of its neighbour).
        self.after, self.before = order[ends], order[ends - 1]

    def match_lengths(self) -> np.ndarray:
        """For each position, the length of the longest match that starts anywhere else.

        A suffix's longest match is with a neighbour in suffix order. Inside a run it is one
        shorter than at the position before, so the samples' matches, streamed in text
        order, give all others.
        """
        shared = self._common(self.after, self.before)
        best = np.zeros(len(self.data), np.int64)
        for place in (self.after, self.before):
            reach = np.zeros(len(self.data), np.int64)
            np.maximum.at(reach, place, place + shared)
            best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(reach)))
        return best

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of suffixes a and b, inside their texts."""
        digest = SpanHasher(self.data)
        limits = np.append(self.starts[1:], len(self.data)) - 1
        limit = [limits[np.searchsorted(self.starts, x, side="right") - 1] - x for x in (a, b)]
        low, high = np.zeros(len(a), np.int64), np.minimum(*limit)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = digest(a, a + middle) == digest(b, b + middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order.

    Suffixes are sorted by a few packed symbols, then those that are still equal by twice
    as many, and so on. A rank is the place of the first suffix of an equal group.
    """
    count, bits = len(symbols), max(1, int(symbols.max()).bit_length() + 1)
    depth = 64 // bits
    key = np.zeros(count, np.uint64)
    for n in range(depth):
        key <<= np.uint64(bits)
        key[:max(count - n, 0)] |= (symbols[n:] + 1).astype(np.uint64)
    rank, left = np.zeros(count, np.int64), np.arange(count)
    while len(left):
        order = np.argsort(key)
        key, left = key[order], left[order]
        place = np.arange(len(left))
        new_key = np.diff(key, prepend=~key[:1]) != 0
        new_rank = np.diff(rank[left], prepend=-1) != 0
        rank[left] += np.maximum.accumulate(np.where(new_key, place, 0)) - np.maximum.accumulate(np.where(new_rank, place, 0))
        alone = new_key & np.append(new_key[1:], True)
        left = left[~alone]
        ahead = np.minimum(left + depth, count - 1)
        key = (rank[left].astype(np.uint64) << np.uint64(32)) | rank[ahead].astype(np.uint64)
        depth *= 2
    order = np.empty(count, np.int64)
    order[rank] = np.arange(count)
    return order


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text, the ranges covered by strings of `length` bytes that start elsewhere too."""
    index = RunLengthIndex(texts)
    found = index.match_lengths() >= length
    spans = []
    for start, text in zip(index.starts.tolist(), texts, strict=True):
        edges = np.flatnonzero(np.diff(found[start:start + len(text)], prepend=False, append=False))
        spans.append([(a, b - 1 + length) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)])
    return spans


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(key, start, end) of passages in docs (key, text) that repeat; ranges may overlap."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                owner, *columns = find_contexts(*text_bytes(piece.column(1)), length)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(pa.array(owner)), *(pa.array(c.view(np.int64)) for c in columns)],
                    names=["key", "start", "windows", "anchor", "context"])

    found = stage(docs.mapInArrow(contexts, CONTEXTS), "contexts")
    span = (F.col("start"), (F.col("start") + F.col("windows") + (length - 1)).alias("end"))

    # Anchors that occur again: all in the same context, or in different ones.
    anchors = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
               .filter("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")))
    again = stage(found.join(anchors, "anchor"), "anchored")
    mixed = again.filter("mixed")
    kinds = stage(mixed.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("one")), "kinds")
    whole = again.filter("not mixed").unionByName(
        mixed.join(kinds.filter("n > 1").select("anchor", "context"), ["anchor", "context"], "left_semi"))

    # One of each different context is compared inside; those that occur once have no other copy.
    many = kinds.groupBy("anchor").agg(F.count("*").alias("contexts"))
    buckets = task_count(kinds.count(), INDEX_CONTEXTS)
    wanted = (kinds.join(many, "anchor").select(
        "one.*", (F.col("n") == 1).alias("single"), (F.col("contexts") > COMMON).alias("common"),
        F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
        .groupBy("key").agg(F.collect_list(F.struct("start", "windows", "single", "common", "bucket")).alias("wanted")))
    body = F.col("text").cast("binary")
    parts = F.transform("wanted", lambda w: w.withField("text", F.substring(
        body, (w["start"] + 1).cast("int"), (w["windows"] + (length - 1)).cast("int"))))
    cut = stage(docs.join(wanted, "key").select("key", F.explode(parts).alias("part")).select("key", "part.*"), "cuts")

    def compare(group: pa.Table) -> pa.Table:
        keys, starts, single = (group.column(c).to_pylist() for c in ("key", "start", "single"))
        rows = [(key, start + a, start + b)
                for key, start, once, spans in zip(keys, starts, single,
                                                   repeated_spans(group.column("text").to_pylist(), length), strict=True)
                if once for a, b in spans]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 3)],
                                    names=["key", "start", "end"])

    partly = cut.filter("not common").groupBy("bucket").applyInArrow(compare, SPANS)
    return (whole.select("key", *span).unionByName(partly)
            .unionByName(common_windows(cut.filter("common"), length)))


def common_windows(cut: DataFrame, length: int) -> DataFrame:
    """Repeated windows of contexts whose anchor is too common for one index, by digests alone."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, text in zip(*(batch.column(n).to_pylist() for n in range(3)), strict=True):
                at = np.arange(len(text) - length + 1)
                digest = SpanHasher(np.frombuffer(text, np.uint8))(at, at + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key)), pa.array(at + start), pa.array(digest.view(np.int64))],
                    names=["key", "start", "digest"])

    windows = cut.select("key", "start", "text").mapInArrow(digests, "key long, start long, digest long")
    twice = windows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    return windows.join(twice, "digest", "left_semi").select("key", "start", (F.col("start") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every document.

    Every byte goes that is covered by a string of `length` bytes which also starts
    anywhere else in the corpus, the same document included. Overlaps count, and no match
    crosses documents. `kept` holds the remaining bytes; they need not be valid UTF-8, as a
    repeat can begin inside a character. n_spans counts the maximal removed runs. Null
    texts are empty. Two rows may share a key only if they are equal; keys may be null.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    given = F.col(f"`{key}`").cast("long")
    own = F.coalesce(given, -1 - F.shiftrightunsigned(F.xxhash64(body), 1))
    source = docs.select(own.alias("key"), body.alias("text"))
    spans = find_repeats(source, length).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    found = docs.select(given.alias("given"), own.alias("key"), body.alias("text")).join(spans, "key", "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                rows = [cut_out(text.encode(), spans or ()) for text, spans in zip(
                    piece.column(1).to_pylist(), piece.column(2).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), *(pa.array(c, k) for c, k in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                    names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return found.select("given", "text", "spans").mapInArrow(
        clean, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_out(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and what is left of a text without the given ranges."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start > at or runs == 0:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    rest = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(rest), runs, rest
