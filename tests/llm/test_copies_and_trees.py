"""Exact copies and the tree of conversation beginnings against plain loops over all rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from landward.llm import copies, prefix_tree, queries

DOC = "doc_id long, text string, kept string, part long, number long"


def plain_copies(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = []
    for form, group in groups.items():
        first, *others = sorted(group)
        digest = hashlib.sha256(form.encode()).hexdigest()
        found += [(row[3], first[3], len(group), row is first, digest) for row in (first, *others)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("parts", [2048, 1])
def test_one_of_equal_texts_stays(spark, monkeypatch, parts):
    monkeypatch.setattr(copies, "PARTS", parts)
    monkeypatch.setattr(copies, "LARGE", 0.1)
    rng = random.Random(1)
    texts = [None, "", " \n", "a b", "ab", "a\x0bb ", "a b", "ä b", "äb", "x" * 100_000, "x " * 100_000]
    texts += [f"text {n}" for n in range(300)] + [" ".join(f"text{rng.randrange(40)}") for _ in range(200)] + ["hot"] * 200
    rows = [(n, t, "old", 1, 2) for n, t in enumerate(texts)] + [(None, "ab  ", "old", 1, 2), (None, "alone", "old", 1, 2)]
    rows += [(7, "twice", "old", 1, 2)] * 3 + [(None, "no name", "old", 1, 2)] * 2
    rng.shuffle(rows)
    done = copies.mark_copies(spark.createDataFrame(rows, DOC))
    assert done.columns == ["doc_id", "text", "part", "number", "keep_id", "group_size", "kept", "text_sha256"]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in done.collect()]
    assert sorted(found, key=repr) == plain_copies(rows)


def test_rows_without_copies_do_not_shuffle(spark, scratch):
    spark.createDataFrame([(n, f"text {n}") for n in range(1000)] + [(-1, "text 5")], "doc_id long, text string").write.parquet(
        f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    hashes = copies.repeat_filter(docs, docs.text)
    assert sum(bin(int.from_bytes(r.bits)).count("1") for r in hashes.collect()) <= 3


def test_copies_of_nothing(spark):
    assert copies.mark_copies(spark.createDataFrame([], DOC)).count() == 0


def plain_tree(turns: list[tuple], ids: list[int | None]) -> set[tuple]:
    said = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: [t[2:] for t in sorted(rows)] for conv, rows in said.items()}
    order = sorted(said, key=lambda conv: (conv is None, conv or 0))
    members = defaultdict(list)
    for conv in order:
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * words
        ends = [conv for conv in members[node] if len(said[conv]) == len(node)]
        ends = ",".join("" if conv is None else str(conv) for conv in sorted(ends, key=lambda c: (c is not None, c or 0)))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("task_turns,fan", [(1 << 18, 256), (40, 2), (7, 3)])
def test_tree_of_conversations(spark, monkeypatch, task_turns, fan):
    monkeypatch.setattr(prefix_tree, "TASK_TURNS", task_turns)
    monkeypatch.setattr(prefix_tree, "FAN", fan)
    rng = random.Random(2)
    turns, ids = [], list(range(90))  # made-up turns; some conversations have none
    for conv in range(4, 80):
        for n in range(rng.randint(0, 6)):
            turns.append((conv, n, ["user", "assistant"][n % 2], rng.choice(["yes", "no way", None])))
    turns += [(conv, n, "user", "same again") for conv in range(90, 130) for n in range(3)]  # many copies
    turns += [(200, n, "user", f"turn {n}") for n in range(300)] + [(201, n, "user", f"turn {n}") for n in range(299)]
    turns += [(202, None, None, "a\nb"), (202, 0, "a", "b"), (203, None, "a", "b"), (203, 0, None, None), (203, 0, None, None),
              (None, 0, "user", "yes"), (204, 0, "us", "er:yes"), (205, 0, "user", ":yes")]
    rng.shuffle(turns)
    rows = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, depth string")
    found = queries.conversation_tree(rows, spark.createDataFrame([(n,) for n in ids], "conv_id long")).collect()
    expected = plain_tree(turns, ids)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_tree(turns, turns.select("conv_id")).count() == 0
