"""Quality rules for documents: counts, repetition, and content lines found by a line model.

The line model is a linear-chain conditional random field over the lines of a text. It
labels each line content or boilerplate; the share of words in content lines decides
whether a document stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landward.llm.hashing import SpanHasher, mix, repeated, word_spans
from landward.llm.textmap import map_texts, text_bytes


def byte_class(values: bytes | range) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[list(values)] = True
    return chosen


SPACE = byte_class(b"\t\n\x0b\x0c\r ")
SYMBOL = byte_class(b"#*$%&|<>")
UPPER = byte_class(range(0x41, 0x5B))
DIGIT = byte_class(range(0x30, 0x3A))
POINT = byte_class(b"!?.,;:")
NOT_FIRST = byte_class(range(0x80, 0xC0))  # bytes after the first of a UTF-8 character

#: Base rule: a document needs this many words, and at most this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Line features that the model weighs; each is a share or a flag from 0 to 1.
FEATURES = ("constant", "symbols", "upper_case", "digits", "punctuation", "short", "repeated_line",
            "many_symbols", "mostly_upper_case", "many_symbols_long", "mostly_upper_case_long")
#: From this many words on, a line's signs weigh in full in the features for long lines.
LONG = 50


@dataclass
class Lines:
    """Counts per text, and the lines of all texts that have a word, in order."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    features: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """Everything the rules and the model need to know about some whole texts."""
    data, edges = text_bytes(texts)
    count = len(texts)
    first, last = edges[:-1], edges[1:]

    def running(mask: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(mask)])

    chars, symbols = running(~SPACE[data] & ~NOT_FIRST[data]), running(SYMBOL[data])
    starts, ends, owner = word_spans(~SPACE[data], edges)
    hasher = SpanHasher(data)
    n_words = np.bincount(owner, minlength=count)

    # Words in windows of three words that occur again in the same text.
    words = hasher(starts, ends)
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    keys = mix(mix(mix(words[inside]) + words[inside + 1]) + words[inside + 2])
    again = inside[repeated(mix(keys + owner[inside].astype(np.uint64)))]
    in_repeat = np.zeros(len(words), bool)
    for k in range(3):
        in_repeat[again + k] = True

    # Lines, cut at newlines, that have a word.
    line_start, line_end, line_owner = word_spans(data != 10, edges)
    a, b = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    full = b > a
    line_start, line_end, line_owner, a, b = (x[full] for x in (line_start, line_end, line_owner, a, b))
    same = np.zeros(len(a), bool)
    earlier = set()  # lines are compared in full; equal hashes only say which
    for n in np.flatnonzero(repeated(mix(hasher(line_start, line_end) + line_owner.astype(np.uint64)))):
        line = line_owner[n], data[line_start[n]:line_end[n]].tobytes()
        same[n] = line in earlier
        earlier.add(line)

    size = np.maximum(chars[line_end] - chars[line_start], 1)

    def share(mask: np.ndarray) -> np.ndarray:
        total = running(mask)
        return np.minimum((total[line_end] - total[line_start]) / size, 1)

    symbol, upper = share(SYMBOL[data]), share(UPPER[data])
    length = np.minimum((b - a) / LONG, 1)
    features = np.stack([
        np.ones(len(a)), symbol, upper, share(DIGIT[data]), share(POINT[data]), b - a < 3, same,
        symbol > 0.05, upper > 0.5, (symbol > 0.05) * length, (upper > 0.5) * length], axis=1).astype(float)
    return Lines(n_words, chars[last] - chars[first], symbols[last] - symbols[first],
                 np.bincount(line_owner[same], minlength=count), np.bincount(owner[in_repeat], minlength=count),
                 line_owner, b - a, features)


@dataclass(frozen=True)
class LineModel:
    """Weights of a chain over two labels, boilerplate (0) and content (1)."""

    weights: np.ndarray  # of each feature, for content against boilerplate
    step: np.ndarray     # of each pair of neighbouring labels

    def content(self, lines: Lines) -> np.ndarray:
        """Which lines are content on the best label path of their text (Viterbi).

        All texts advance together, one line at a time; equal scores prefer content.
        """
        score = lines.features @ self.weights
        starts, lengths = _runs(lines.owner)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        back = np.zeros((len(score), 2), np.int8)
        best = np.zeros((len(starts), 2))
        for t in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -t))  # texts with more than t lines
            at = starts[:active] + t
            if t:
                ways = best[:active, :, None] + self.step
                back[at] = ways[:, 1] >= ways[:, 0]
                best[:active] = ways.max(axis=1)
            best[:active, 1] += score[at]
        label = np.zeros(len(score), bool)
        now = (best[:, 1] >= best[:, 0]).astype(np.int8)
        for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
            active = int(np.searchsorted(-lengths, -t))
            at = starts[:active] + t
            label[at] = now[:active] == 1
            now[:active] = back[at, now[:active]]
        return label


def _runs(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return starts, np.diff(starts, append=len(owner))


def train(features: np.ndarray, owner: np.ndarray, label: np.ndarray, rounds: int = 150,
          rate: float = 0.5, decay: float = 1e-3) -> LineModel:
    """Fit a model to lines with known labels by maximum likelihood (forward-backward)."""
    weights, step = np.zeros(features.shape[1]), np.zeros((2, 2))
    if len(owner) == 0:
        return LineModel(np.eye(1, features.shape[1])[0], step)  # nothing known: all lines are content
    starts, lengths = _runs(owner)
    width = int(lengths.max())
    at = np.minimum(starts[:, None] + np.arange(width), len(owner) - 1)
    real = np.arange(width) < lengths[:, None]
    pair = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[at][:, :-1][pair], label[at][:, 1:][pair]), 1)
    total, total_step = np.zeros(len(weights)), np.zeros((2, 2))
    for _ in range(rounds):
        score = np.zeros((*at.shape, 2))
        score[..., 1] = np.where(real, (features @ weights)[at], 0)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, width):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + step, axis=1)
        for t in range(width - 2, -1, -1):
            ahead = np.logaddexp.reduce(step + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(pair[:, t, None], ahead, 0)
        end = np.logaddexp.reduce(forward[np.arange(len(at)), lengths - 1], axis=1)
        chance = np.exp(forward[..., 1] + backward[..., 1] - end[:, None])[real]
        joint = np.exp(forward[:, :-1, :, None] + step + (score + backward)[:, 1:, None, :] - end[:, None, None, None])
        slope = features.T @ (label - chance) / len(owner) - decay * weights
        slope_step = (seen - joint[pair].sum(axis=0)) / len(owner) - decay * step
        total += slope ** 2
        total_step += slope_step ** 2
        weights = weights + rate * slope / np.sqrt(total + 1e-12)
        step = step + rate * slope_step / np.sqrt(total_step + 1e-12)
    return LineModel(weights, step)


def label_lines(features: np.ndarray, owner: np.ndarray, good: np.ndarray, rounds: int = 10) -> np.ndarray:
    """A label for each line, where only whole documents are marked: `good` holds 1 or 0 per line's document.

    Lines of good documents are content. A bad document has at least one line of boilerplate, but
    may have content too: a model of single lines, fitted to the labels so far, decides for each of its
    lines, and the least likely content of them is always boilerplate. This is repeated until no label changes.
    """
    label = good
    if len(owner) == 0:
        return label
    starts, _ = _runs(owner)
    for _ in range(rounds):
        score = features @ train(features, np.arange(len(owner)), label).weights
        new = np.where(good == 1, 1, score >= 0).astype(int)
        worst = np.lexsort((score, owner))[starts]
        new[worst[good[worst] == 0]] = 0
        if np.array_equal(new, label):
            break
        label = new
    return label


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = 1000, longest: int = 32) -> LineModel:
    """Learn the line labels from documents marked good (quality 1) or bad (quality 0).

    Each line gets a label of its own, see `label_lines`. The model is fitted on `sample` labelled documents, half of them of each kind if there are enough,
    chosen by a hash of their ids, and on `longest` lines of each at most. Rows without id
    or label are left out. Without labelled documents every line counts as content.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = None
    for quality in (0, 1):
        part = known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    ids = {row.doc_id: row.quality for row in chosen.collect()}
    kind = T.StructType([T.StructField("lines", T.ArrayType(T.ArrayType(T.DoubleType())))])

    def compute(texts: pa.Array) -> list:
        lines = read_lines(texts)
        bounds = np.searchsorted(lines.owner, np.arange(len(texts) + 1))
        return [[lines.features[a:min(b, a + longest)].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]]

    rows = map_texts(docs.filter(F.col("doc_id").isin(list(ids))).select("doc_id", "text"), compute, kind,
                     keep=["doc_id"]).collect() if ids else []
    rows = sorted((row.doc_id, row.lines) for row in rows if row.lines)
    if not rows:
        return train(np.zeros((0, len(FEATURES))), np.zeros(0, int), np.zeros(0, int))
    features = np.concatenate([np.array(lines) for _, lines in rows])
    owner = np.repeat(np.arange(len(rows)), [len(lines) for _, lines in rows])
    return train(features, owner, label_lines(features, owner, np.array([ids[doc] for doc, _ in rows])[owner]))


VERDICT = T.StructType(
    [T.StructField(name, T.LongType()) for name in
     ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("content_share", T.DoubleType()),
       T.StructField("kept", T.BooleanType())])


def judge(docs: DataFrame, model: LineModel, keep: list[str] | None = None, least_content: float = 0.5) -> DataFrame:
    """docs with the counts of its whole texts and the verdict `kept`.

    A document fails the base rule if it has under 50 words, or over half of its words in
    windows of three words that repeat. Of the others, those stay whose content lines hold
    at least `least_content` of the words. Null and empty texts have no words and fail.
    `keep` names the columns to carry along, all by default.
    """
    def compute(texts: pa.Array) -> list:
        lines = read_lines(texts)
        content = np.bincount(lines.owner, weights=lines.words * model.content(lines), minlength=len(texts))
        share = content / np.maximum(lines.n_words, 1)
        failed = (lines.n_words < LEAST_WORDS) | (100 * lines.n_repeat_words > MOST_REPEATED * lines.n_words)
        return [pa.array(x) for x in (lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines,
                                      lines.n_repeat_words, failed, share, ~failed & (share >= least_content))]
    return map_texts(docs, compute, VERDICT, keep)
