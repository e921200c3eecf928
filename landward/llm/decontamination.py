"""Find benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.llm.hashing import SpanHasher, word_spans
from landward.llm.staging import stage
from landward.llm.textmap import pieces, text_bytes

#: Word bytes: digits, letters and everything beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Free positions between two documents, more than any phrase with its slack can bridge.
BETWEEN = 1 << 10
#: Text in one segment of the index.
SEGMENT_BYTES = 1 << 20
#: Item text that one search sends to every task; more items are searched in turns.
QUERY_BYTES = 8 << 20

#: Stands for a null key inside a segment.
NO_KEY = -1 << 63

INDEX = "segment string, docs binary, starts binary, words binary, terms binary, offsets binary, positions binary"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit term ids of all words, end to end, and the number of words before each text."""
    data, edges = text_bytes(texts)
    data = LOWER[data]
    starts, ends, owner = word_spans(IS_WORD[data], edges)
    counts = np.bincount(owner, minlength=len(texts))
    return SpanHasher(data)(starts, ends), np.concatenate([[0], np.cumsum(counts)])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A positional inverted index of whole texts, one row per segment of documents.

    A segment holds its distinct terms in order, and for each the ascending positions of
    all its occurrences. A document's words have consecutive positions, with a gap to the
    next document. Null and empty texts have no words but stay in the index. Common terms
    need no care: their postings are as long as a segment at most.
    """
    source = docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`").cast("string"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1, SEGMENT_BYTES):
                terms, before = terms_of(piece.column(1))
                words = np.diff(before)
                starts = before[:-1] + BETWEEN * np.arange(len(words))
                positions = np.arange(len(terms)) + np.repeat(starts - before[:-1], words)
                order = np.argsort(terms, kind="stable")
                distinct, offsets = np.unique(terms[order], return_index=True)
                row = {"docs": (piece.column(0).fill_null(NO_KEY).to_numpy(), "<i8"), "starts": (starts, "<i8"),
                       "words": (words, "<i8"), "terms": (distinct, "<u8"),
                       "offsets": (np.append(offsets, len(terms)), "<i4"), "positions": (positions[order], "<i4")}
                yield pa.RecordBatch.from_pydict({"segment": pa.array([uuid.uuid4().hex])} | {
                    name: pa.array([column.astype(kind).tobytes()], pa.binary()) for name, (column, kind) in row.items()})

    return source.mapInArrow(work, INDEX)


class Phrases:
    """All windows of a set of items, as term ids padded on the right."""

    def __init__(self, items: pa.Array, texts: pa.Array, width: int):
        terms, before = terms_of(texts)
        windows = []
        for item, (start, end) in enumerate(zip(before, before[1:], strict=False)):
            for at in range(start, max(start + 1, end - width + 1)) if end > start else ():
                windows.append((item, at, min(width, end - at)))
        self.items = items
        self.item, at, self.length = np.array(windows, np.int64).reshape(-1, 3).T
        reach = np.minimum(np.arange(width), self.length[:, None] - 1)
        self.terms = terms[at[:, None] + reach] if len(windows) else np.zeros((0, width), np.uint64)


def find_phrases(phrases: Phrases, terms: np.ndarray, offsets: np.ndarray, positions: np.ndarray,
                 slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position of its first word) of each match in one segment.

    The postings of each phrase's rarest term give the candidates. Terms from rare to
    common then keep those candidates that have the term at its own offset, or within
    `slack` positions of it.
    """
    none = np.zeros(0, np.int64)
    if len(terms) == 0 or len(phrases.terms) == 0:
        return none, none
    width = phrases.terms.shape[1]
    rank = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    alive = np.flatnonzero((terms[rank] == phrases.terms).all(axis=1))
    rank = rank[alive]
    sizes = np.diff(offsets)
    by_rarity = np.argsort(sizes[rank], axis=1, kind="stable")
    rarest = rank[np.arange(len(alive)), by_rarity[:, 0]] if len(alive) else none
    count = sizes[rarest] if len(alive) else none
    phrase = np.repeat(np.arange(len(alive)), count)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    place = np.minimum(by_rarity, phrases.length[alive][:, None] - 1)
    start = positions[offsets[rarest][phrase] + within] - place[phrase, 0]
    span = int(positions.max()) + 2 * BETWEEN
    postings = np.repeat(np.arange(len(terms)), sizes) * span + positions  # ascending
    for k in range(1, width):
        if len(phrase) == 0:
            break
        column = by_rarity[phrase, k]
        wanted = rank[phrase, column] * span + start + place[phrase, k]
        found = np.minimum(np.searchsorted(postings, wanted - slack), len(postings) - 1)
        keep = (postings[found] >= wanted - slack) & (postings[found] <= wanted + slack)
        phrase, start = phrase[keep], start[keep]
    return alive[phrase], start


FOUND = "segment string, place long, `{}` long, n_words long, spans array<struct<start: long, end: long>>, " \
        "items array<string>, near_items array<string>"


def search(index: DataFrame, items: pa.Table, width: int = 10, slack: int = 2, key: str = "doc_id") -> DataFrame:
    """One row per indexed document, named by its segment and place: what it shares with the items (key, text).

    An item is cut into windows of `width` consecutive words; one with fewer words, but
    not none, is one window. Columns: the document's key; n_words; spans, the word ranges
    that exact occurrences of windows cover; items, the keys of items that occur exactly;
    near_items, the keys of items with a window whose words all stand within `slack`
    positions of their places, exact matches included. The items go to every task.
    """
    phrases = Phrases(items.column("key").combine_chunks(), items.column("text").combine_chunks(), width)
    names = phrases.items.to_pylist()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def names_by_doc(doc: np.ndarray, phrase: np.ndarray, count: int) -> pa.Array:
        lists = [set() for _ in range(count)]
        for d, i in np.unique(np.stack([doc, phrases.item[phrase]], axis=1), axis=0).tolist():
            lists[d].add(names[i])
        return pa.array([sorted(x) for x in lists], pa.list_(pa.string()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n].as_buffer() for name in batch.schema.names[1:]}
                docs, starts, words = (np.frombuffer(row[c], "<i8") for c in ("docs", "starts", "words"))
                offsets, positions = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("offsets", "positions"))
                postings = np.frombuffer(row["terms"], "<u8"), offsets, positions
                phrase, at = find_phrases(phrases, *postings, 0)
                doc = np.searchsorted(starts, at, side="right") - 1
                near, near_at = find_phrases(phrases, *postings, slack)
                near_doc = np.searchsorted(starts, np.maximum(near_at, 0), side="right") - 1
                cover = np.zeros(int(starts[-1] + words[-1]) + width + 2, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + phrases.length[phrase], -1)
                edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False, append=False))
                first, last = edges[::2], edges[1::2]
                owner = np.searchsorted(starts, first, side="right") - 1
                bounds = np.searchsorted(owner, np.arange(len(docs) + 1)).astype(np.int32)
                ranges = pa.StructArray.from_arrays(
                    [pa.array(first - starts[owner]), pa.array(last - starts[owner])], fields=list(span))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("segment")[n].as_py()] * len(docs)), pa.array(np.arange(len(docs))),
                     pa.array(docs, mask=docs == NO_KEY), pa.array(words), pa.ListArray.from_arrays(bounds, ranges),
                     names_by_doc(doc, phrase, len(docs)), names_by_doc(near_doc, near, len(docs))],
                    names=["segment", "place", key, "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(work, FOUND.format(key))


def covered_words(spans: str) -> F.Column:
    """How many words a column of word ranges covers; ranges may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda held, s: F.struct(
            F.greatest(held["reach"], s["end"]).alias("reach"),
            (held["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], held["reach"]))).alias("words")),
        lambda held: held["words"])


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 2, key: str = "doc_id",
                  item_key: str = "item_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_hit, items, near_items) for every document; see `search`.

    n_hit counts the words inside exact occurrences. Documents without words and items
    without words match nothing; an item without key has the empty key; items that share
    a key count as one. Items are sent to the tasks QUERY_BYTES at a time: more of them
    mean more passes over the stored index, not more memory.
    """
    index = stage(build_index(docs, key, text), "postings", group_bytes=16 * SEGMENT_BYTES)
    rows = items.select(F.coalesce(F.col(f"`{item_key}`").cast("string"), F.lit("")).alias("key"),
                        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    turns = 1 + (size or 0) // QUERY_BYTES
    found = None
    for turn in range(turns):
        part = rows.filter(F.pmod(F.xxhash64("key", "text"), F.lit(turns)) == turn).toArrow()
        one = search(index, part, width, slack, key)
        found = one if found is None else found.unionByName(one)
    if turns > 1:
        together = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near_items")]
        found = found.groupBy("segment", "place").agg(F.first(key).alias(key), F.first("n_words").alias("n_words"),
                                       F.flatten(F.collect_list("spans")).alias("spans"), *together)
    return found.select(key, "n_words", covered_words("spans").alias("n_hit"), "items", "near_items")
