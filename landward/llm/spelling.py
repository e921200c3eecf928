"""Group spelling variants: words of a corpus that are one letter apart, each led to its common form.

Letters are first reduced to a few symbols, so that words which look alike often become the
same reduced word. Each word then generates every reduced word within one edit of its own and
meets the vocabulary there; what meets is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landward.llm.hashing import mix
from landward.llm.staging import stage

#: Symbols that letters are reduced to, by code point; a power of two.
SYMBOLS = 8
#: Size of the filter over reduced words, in bits. It is sent to all tasks, so it doesn't grow
#: with the vocabulary; one that fills it only lets more rows into the join.
FILTER_BITS = 1 << 26
#: Reduced words that a task generates at once.
CHUNK = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """(word, n) for each word of at least `shortest` letters that occurs `fewest` times or more.

    A word is a whole run of the letters A to Z, a to z and U+00C0 to U+00FF, with A to Z in
    lower case. Null and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), 0)
    found = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return (found.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= fewest))


def _by_length(words: list[str], room: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the list, and a row of symbols for each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:], strict=False):
        length = int(lengths[order[start]])
        step = max(1, room // ((2 * length + 1) * (SYMBOLS + 1)))
        for at in range(start, end, step):
            rows = order[at:min(at + step, end)]
            codes = np.frombuffer("".join([words[n] for n in rows]).encode("utf-32-le"), np.uint32)
            yield rows, (codes.reshape(len(rows), length) % SYMBOLS + 1).astype(np.uint64)


def reduced_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key for the reduced form of each word; equal forms have equal keys."""
    keys = np.zeros(len(words), np.uint64)
    for rows, symbols in _by_length(words, CHUNK):
        powers = np.multiply.accumulate(np.full(symbols.shape[1], _BASE, np.uint64))
        keys[rows] = (symbols * powers).sum(axis=1)
    return mix(keys)


def neighbour_keys(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word, the keys of all reduced words within one edit of its own, each once.

    Yields (places in the list, keys), one for each pair of word and key. A form is a number
    whose digits are its symbols, so an edit shifts or changes part of a sum.
    """
    for rows, symbols in _by_length(words, CHUNK):
        count, length = symbols.shape
        powers = np.multiply.accumulate(np.full(length + 1, _BASE, np.uint64))
        sums = np.zeros((count, length + 1), np.uint64)
        np.cumsum(symbols * powers[:length], axis=1, out=sums[:, 1:])
        whole = sums[:, -1:]
        every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        dropped = sums[:, :-1] + (whole - sums[:, 1:]) * _BACK
        changed = whole[:, :, None] + (every - symbols[:, :, None]) * powers[:length, None]
        added = (sums + (whole - sums) * _BASE)[:, :, None] + every * powers[:, None]
        keys = np.concatenate([dropped, changed.reshape(count, -1), added.reshape(count, -1)], axis=1)
        keys.sort(axis=1)  # the word's own form is among those changed to the same symbol
        first = np.ones(keys.shape, bool)
        np.not_equal(keys[:, 1:], keys[:, :-1], out=first[:, 1:])
        yield np.repeat(rows, first.sum(axis=1)), mix(keys[first])


def _add_keys(vocabulary: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = reduced_keys(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], names=["key", "near", "near_n"])

    return vocabulary.select("word", "n").mapInArrow(work, "key long, near string, near_n long")


def _filter_of(keyed: DataFrame) -> np.ndarray:
    """One bit for each value that the low bits of a key can take, set if a word has it."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = keyed.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(32767)).alias("bit"))
    found = np.zeros((max(1, FILTER_BITS >> 15), 4096), np.uint8)
    for row in bits.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of a stored vocabulary (word, n) that differ by one edit.

    An edit adds, drops or changes one letter. Both directions of a pair are returned.
    """
    keyed = _add_keys(vocabulary)
    known = _filter_of(keyed)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, keys in neighbour_keys(batch.column(0).to_pylist()):
                place = keys & np.uint64(FILTER_BITS - 1)
                there = known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
                yield pa.RecordBatch.from_arrays([pa.array(keys[there].view(np.int64)), batch.column(0).take(
                    pa.array(rows[there]))], names=["key", "word"])

    around = vocabulary.select("word").mapInArrow(work, "key long, word string")
    # Spark takes either side for as small as the vocabulary's files and would send it whole to the driver.
    return (around.join(keyed.hint("merge"), "key").filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of a vocabulary (word, n).

    A word's form is the most frequent word one edit away (of equals the first in code-point
    order) if that occurs at least `ratio` times as often, else null; `ratio` is over 1. `root`
    is where following the forms ends, the word itself if it has none. n_near counts the words
    one edit away. Words are distinct and not null.
    """
    vocabulary = stage(words.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = stage(vocabulary.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    # Each step doubles how far a word sees. Counts grow along the way, so there are few steps.
    ahead, moved = forms.filter("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        beyond = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = stage(ahead.join(beyond.hint("merge"), "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        moved = not ahead.filter("moved").isEmpty()
        ahead = ahead.drop("moved")
    return forms.join(ahead.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """`group_variants` for all words of the documents' texts that `count_words` finds."""
    return group_variants(count_words(docs, text))
