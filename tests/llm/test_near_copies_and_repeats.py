"""Near copies and repeated passages against plain comparisons of everything with everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from landward.llm import repeats, simhash

SCHEMA = "doc_id long, text string, source string, fingerprint string, n_bytes string"


def table(spark, texts: dict[int, str | None]):
    """Documents with extra columns named like results."""
    return spark.createDataFrame([(n, t, "web", "old", "old") for n, t in texts.items()], SCHEMA)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[n:n + 3]) for n in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    counts = [sum(xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1 for s in shingles) for bit in range(64)]
    return sum(1 << bit for bit, count in enumerate(counts) if 2 * count > len(shingles))


def test_groups_of_near_copies(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(4)]
    texts = {}
    for text in base:
        for _ in range(8):  # made-up near copies: one word changed each
            parts = text.split()
            parts[rng.randrange(300)] = "other"
            texts[len(texts)] = " ".join(parts)
    texts |= {100: None, 101: "", 102: " \t\n", 103: "Two words", 104: "two WORDS", 105: "É one two", 106: base[0]}
    prints = {n: plain_fingerprint(t) for n, t in texts.items()}
    group = {n: n for n in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {n: (prints[n], group[n]) for n in texts}
    assert len(set(group.values())) < len(texts) - 15


def test_near_copies_of_nothing(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_split_cells_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(1)
    values = rng.integers(-2**62, 2**62, 60)
    values = np.unique(np.concatenate([values, values ^ 5, values ^ (1 << 40), values ^ (1 << 40) ^ 5]))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")

    def groups():
        links = simhash.connected_components(simhash.link_fingerprints(prints, 3)).collect()
        return sorted((r.node, r.component) for r in links)

    whole = groups()
    assert len(whole) == len(values) and len({c for _, c in whole}) == 60
    monkeypatch.setattr(simhash, "CELL_ROWS", 50)
    assert groups() == whole


def covered(texts: list[bytes], length: int) -> list[list[bool]]:
    starts = {}
    for n, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            starts.setdefault(text[at:at + length], []).append((n, at))
    marks = [[False] * len(text) for text in texts]
    for places in starts.values():
        if len(places) > 1:
            for n, at in places:
                marks[n][at:at + length] = [True] * length
    return marks


def test_index_finds_every_repeat():
    rng = random.Random(7)
    for _ in range(150):
        letters = rng.choice(["ab", "abcdefgh"])
        texts = ["".join(rng.choices(letters, k=rng.randrange(80))).encode() for _ in range(rng.randrange(1, 6))]
        texts += [text[rng.randrange(10):] + b"\0" + text for text in texts[:2]]
        length = rng.choice([3, 8, 12])
        found = repeats.repeated_spans(texts, length)
        marks = [[any(a <= n < b for a, b in spans) for n in range(len(text))]
                 for text, spans in zip(texts, found, strict=True)]
        assert marks == covered(texts, length)


@pytest.mark.parametrize("common", [1, 20_000])
def test_removal_over_documents(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rng = random.Random(11)
    prose = ["".join(rng.choices("abcdé ", k=700)) for _ in range(12)]
    passage = prose[0][100:420]
    texts = {n: t for n, t in enumerate(prose)}
    texts |= {n + 20: prose[n][:250] + passage[n:] + prose[n][300:] for n in range(1, 9)}
    texts |= {50: prose[2], 51: None, 52: "", 53: "short", 54: "x" * 1000, 55: "short"}
    marks = dict(zip(texts, covered([(t or "").encode() for t in texts.values()], 200), strict=True))
    rows = repeats.remove_repeats(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, mark = (texts[row.doc_id] or "").encode(), marks[row.doc_id]
        assert bytes(row.kept) == bytes(b for b, m in zip(text, mark, strict=True) if not m)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(mark))
        assert row.n_spans == sum(m and not before for m, before in zip(mark, [False, *mark], strict=False))


def test_removal_of_equal_rows_and_null_keys(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=300))
    rows = repeats.remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, "a"), (None, "b")],
                                                        "doc_id long, text string")).collect()
    assert sorted((r.n_removed, bytes(r.kept)) for r in rows) == [(0, b"a"), (0, b"b"), (300, b""), (300, b"")]
