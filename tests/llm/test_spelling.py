"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from landward.llm import spelling
from landward.llm.staging import stage

SCHEMA = "word string, text string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:])


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(others, key=lambda v: (-words[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    found = {}
    for w in words:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, words[w], len(near[w]), words[form[w]] if w in form else None)
    return found


def test_variants_of_made_up_words(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t", "12 % x", "Größe " * 9, "grösse " * 3, "GrÖße " * 4]
    for _ in range(12):  # words with one to three letters added, dropped or changed
        word = "".join(rng.choices("aeinrstà", k=rng.randint(5, 9)))
        for n in range(12):
            parts = list(word)
            for _ in range(n % 4):
                k = rng.randrange(len(parts))
                parts[k:k + rng.randint(0, 1)] = rng.choice(["", "a", "é", "st"])
            texts.append(" ".join(["".join(parts)] * rng.choice([2, 3, 5, 8, 20])))
    texts += ["abcde-" * 40, "abcdx, " * 20, "abcxx; " * 10, "abxxx." * 5, "y" * 3000 + " ", ("y" * 3000 + " ") * 2,
              ("y" * 2999 + " ") * 8]
    docs = spark.createDataFrame([("old", t, 1) for t in texts], SCHEMA)
    rows = spelling.spelling_variants(docs).collect()
    expected = plain_variants(texts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected
    assert len(rows) == len(expected) > 50 and expected["abxxx"][:2] == ("abcxx", "abcde")


def test_a_full_filter_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_BITS", 8)
    words = spark.createDataFrame([("house", 9), ("mouse", 3), ("hose", 4), ("garden", 5)], "word string, n long")
    assert {(r.word, r.form, r.n_near) for r in spelling.group_variants(words).collect()} == {
        ("house", None, 2), ("mouse", "house", 1), ("hose", "house", 1), ("garden", None, 0)}


def test_no_vocabulary_is_sent_whole(spark):
    words = spark.createDataFrame([("house", 9), ("mouse", 3)], "word string, n long")
    for found in (spelling.near_words(stage(words, "words")), spelling.group_variants(words)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
