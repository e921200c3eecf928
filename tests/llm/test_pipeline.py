"""The corpus pipeline over a small table with cases that each stage must catch."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from landward.llm.staging import stage


def test_stages_take_out_what_they_should(spark, scratch):
    rng = random.Random(1)
    prose = [". ".join(" ".join(rng.choices(["tree", "river", "stone", "wind", "field", "light", "bird", "road"], k=12))
                       for _ in range(12)) for _ in range(30)]
    item = " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=15))
    junk = "\n".join(" ".join(f"{w}###" for w in rng.choices(["buy", "now", "cheap", "win", "gold", "fast"], k=12)) for _ in range(8))
    texts = {n: t for n, t in enumerate(prose)}
    texts |= {100: prose[0], 101: prose[1] + " " + item, 102: junk, 103: None, 104: prose[2] + " Write to a.b@mail.example.org"}
    rows = [(n, t, "en", n, n, len(t or "")) for n, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long, row_number long, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    labels = [(n, 1, 0) for n in range(20)] + [(102, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    columns, left = docs.columns, []
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, scratch), "test")
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.filter("doc_id <> n_words or doc_id <> row_number or kept <> 'en'").isEmpty()
    assert set(texts) - set(left[0]) == {102, 103}
    assert 100 not in left[1] and 0 in left[1]
    assert set(left[1]) - set(left[2]) == {101}
    assert set(left[3]) == set(left[2])
    assert all("@" not in text for text in left[3].values())
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(left[3])
    assert max(np.bincount([r.sequence_id for r in packed if r.sequence_id < 100] or [0])) >= 1


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_themselves(spark, scratch):
    rng = random.Random(2)
    clean = [" ".join(rng.choices(["tree", "river", "stone", "wind", "field", "light", "bird", "road"], k=150)) for _ in range(6)]
    item = " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=15))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    def left(step, rows):
        docs = stage(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "test")
        return sorted(((r.doc_id, r.text) for r in step(spark, docs, scratch).collect()), key=str)

    unique = [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3])]
    copies = [(8, clean[4]), (8, clean[4]), (9, clean[4]), (None, clean[4]), (None, clean[5]), (None, clean[5])]
    assert left(corpus_pipeline.drop_near_copies, unique + copies) == sorted(
        [*unique, (8, clean[4]), (None, clean[5])], key=str)
    hit = [(None, clean[4] + " " + item), (7, clean[5] + " " + item)]
    assert left(corpus_pipeline.drop_contaminated, unique + hit) == sorted(unique, key=str)
