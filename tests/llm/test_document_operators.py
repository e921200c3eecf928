"""Operators that look at one text, page or conversation at a time, and packing and sharding."""

from __future__ import annotations

import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landward.llm import chat, decontamination, licences, packing, pages, personal_data, quality, sharding
from landward.llm.queries import control_strings, vocabulary

DOC = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no key")]


def test_conversations_come_back_as_they_went_in(spark):
    # Made-up turns, some with what other templates take for control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|> <\\|says|> [\\/INST] a|b"),
             (1, 2, "assistant", None), (1, 3, "assistant", "more"), (1, 4, None, "x"), (2, None, "user", "late"),
             (2, 0, "user", "same"), (2, 0, "user", "same"), (3, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(rows).select(
        "*", chat.read_turns(F.col("text")).alias("said"), chat.learned_text(F.col("segments")).alias("learned"))
    found = {r.conv_id: r for r in done.collect()}
    assert [(t.role, t.text) for t in found[1].said] == [(r or "", t or "") for _, _, r, t in turns[:5]]
    assert [t.text for t in found[2].said] == ["late", "same", "same"]
    assert found[1].learned == turns[1][3] + "more" and found[3].learned == "" and len(found[3].said) == 1
    assert found[1].text.count("<|turn|>") == 3 and "[INST]" not in found[1].text and "</s>" not in found[1].text
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["tree", "Haus", "été", "12", "<|endoftext|>", "\n\n", "東京"], k=rng.randrange(1, 900)))
             for _ in range(150)] + ["word " * 5000]
    docs = spark.createDataFrame([*enumerate(texts, 10), *ODD], DOC)
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), capacity=512,
                                  control=control_strings("byte_bpe_50k.json")).collect()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert 50256 in reader.encode("a <|endoftext|> b").ids
    pieces = {}
    for row in sorted(rows, key=lambda r: r.piece):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 512 and (row.piece == 0 or row.length == 512)
        pieces.setdefault(row.doc_id, []).extend(ids)
    for key, text in enumerate(texts, 10):
        assert pieces[key] == [*reader.encode(text, add_special_tokens=False).ids, 0]
    assert pieces[1] == pieces[2] == [0] and len(pieces[4]) == 2 * 2
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 512


def test_many_splits_waste_little(spark):
    rng = random.Random(8)
    texts = [" ".join(["word"] * rng.randrange(3, 700)) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC).repartition(300)
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), capacity=512).collect()
    places: dict[int, list] = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in places.values():
        ends = [0, *(start + length for start, length in sorted(parts))]
        assert [start for start, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(range(1200))
    assert len(places) <= 1.01 * -(-sum(row.length for row in rows) // 512) + 1


def test_long_white_space_is_tokenised():
    tokens = packing.encoder(vocabulary("byte_bpe_50k.tiktoken"), (("<|x|>", 50256),))
    for text in ("a" + " " * 600_000 + "b", "\n" * 600_001, "a \t" * 3 + "\n" * 500_001 + "<|x|> b", " " * 700_000 + "\n."):
        assert packing.token_ids(tokens, text) == tokens.encode(text, allowed_special="all")
    assert len(packing.token_ids(tokens, "a" + " " * 2_000_000 + "b")) > 2


def test_packing_wastes_little():
    rng = np.random.default_rng(5)
    sizes = np.clip(rng.lognormal(6, 1, 20_000), 1, 2047).astype(int)
    packer = packing.Packer(2048, 0)
    rows = [row for size in sizes.tolist() for row in packer.add((), size)] + packer.finish()
    assert sorted(row[0] for row in rows) == sorted(sizes.tolist())
    assert len({row[1] for row in rows}) < 1.01 * sizes.sum() / 2048


def test_licences_in_any_dress(spark):
    mit = licences.NOTICES[-1][1]
    texts = [(10, "Copyright (c) 1999 A. Person\n\n" + mit.upper().replace(" ", "\n", 40)),
             (11, "Some prose.\nlicenced under the apache licence, version 2.0\nMore prose."),
             (12, "Licensed under the Apache License, Version 2.0. But not quite."),
             (13, "* Released under the MIT License! *")]
    rows = licences.scan_licences(spark.createDataFrame([*texts, *ODD], DOC), licences.known_licences(spark)).collect()
    found = {r.doc_id: (r.text_licence, r.notices) for r in rows}
    assert len(rows) == len(texts) + len(ODD)
    assert found[10] == ("MIT", []) and found[11] == (None, ["Apache-2.0"]) and found[12] == (None, [])
    assert found[13] == ("MIT", ["MIT"]) and found[1] == found[2] == found[None] == (None, [])


def test_licence_words_without_end(spark):
    texts = [(1, "license " * 80_000), (2, "the new " * 80_000 + "bsd license"), (3, "the new BSD license")]
    rows = licences.scan_licences(spark.createDataFrame(texts, DOC), licences.known_licences(spark)).collect()
    assert {(r.doc_id, r.text_licence) for r in rows} == {(1, None), (2, None), (3, None)}


def test_licence_files_and_headers(spark):
    folder = os.path.join(os.path.dirname(__file__), "licence_files")
    files = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            files[name.removesuffix(".txt")] = file.read()
    texts = [(name, text) for name, text in files.items()]
    texts += [(name, text.split("\n", 1)[1]) for name, text in files.items() if name != "Apache-2.0"]
    full = dict(reversed(licences.full_texts()))
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Apache-2.0"):  # with other line breaks
        paragraphs = re.split(r"\n\s*\n", full[name])
        texts.append((name, "\n\n".join(p if re.search(r"(?m)^\s*Copyright", p) else textwrap.fill(" ".join(p.split()), 100)
                                        for p in paragraphs)))
    headers = {
        "Apache-2.0": '# Copyright 2020 A. Person\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n'
                      "# you may not use this file except in compliance with the License.\n\nimport os",
        "GPL-3.0": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
                   "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, "
                   "or\n * (at your option) any later version.\n *\n * More.",
        "MIT": "// SPDX-License-Identifier: MIT\nint main() {}"}
    rows = [*enumerate(text for _, text in texts), *enumerate(headers.values(), 100)]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, DOC), licences.known_licences(spark)).collect()}
    assert [found[n].text_licence for n in range(len(texts))] == [name for name, _ in texts]
    assert [(found[n].text_licence, found[n].notices) for n in range(100, 103)] == [(None, [name]) for name in headers]


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = [(n, "x" * rng.randrange(1, 4000) + str(n // 3)) for n in range(10, 3010)] + [(n + 5000, "copy") for n in range(500)]
    rows = sharding.shard_documents(spark.createDataFrame([*texts, *ODD], DOC), shards=16).collect()
    assert len(rows) == len(texts) + len(ODD)
    loads, slots, homes, body = [0] * 16, {}, {}, dict(texts)
    for row in rows:
        loads[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
        homes.setdefault(body.get(row.doc_id, "odd"), set()).add(row.shard)
    assert max(loads) - min(loads) < 0.001 * sum(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for text, h in homes.items() if text != "odd")
    assert sharding.shard_documents(spark.createDataFrame([], DOC)).count() == 0


def test_large_corpora_are_sharded_by_bundles(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUNDLES", 64)
    monkeypatch.setattr(sharding, "CELL_ROWS", 100)
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat(cast(id % 2500 as string), 1 + id % 7)").alias("text"))
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(4))
    assert len({r.shard for r in rows}) == 4


def plain_phrases(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("query_bytes", [60, 1 << 20])
def test_benchmark_passages(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(decontamination, "QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    words = ["a", "b", "c", "dé", "E5"]
    items = [(str(n), " ".join(rng.choices(words, k=rng.randrange(1, 9)))) for n in range(12)]
    items += [("n", None), ("e", "?!"), (None, "dé dé dé dé b")]
    docs = [(n + 10, rng.choice([" ", ", "]).join(rng.choices(words, k=rng.randrange(60)))) for n in range(40)]
    width = 4
    windows = {}
    for key, text in items:
        said = plain_phrases(text)
        for at in range(max(1, len(said) - width + 1)) if said else ():
            windows.setdefault(tuple(said[at:at + width]), set()).add(key or "")
    rows = decontamination.contamination(spark.createDataFrame([*docs, *ODD], DOC),
                                         spark.createDataFrame(items, "item_id string, text string"), width).collect()
    assert len(rows) == len(docs) + len(ODD)
    found = {r.doc_id: r for r in rows}
    for key, text in docs:
        said, hit, names = plain_phrases(text), set(), set()
        for window, keys in windows.items():
            for at in range(len(said) - len(window) + 1):
                if tuple(said[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= keys
        assert (found[key].n_words, found[key].n_hit, set(found[key].items)) == (len(said), len(hit), names)
        assert names <= set(found[key].near_items)


def test_proximity_allows_some_slack(spark):
    docs = spark.createDataFrame([(1, "red green big blue"), (2, "red x x x x x x green blue"), (3, "red green blue")], DOC)
    items = spark.createDataFrame([("i", "red green blue")], "item_id string, text string")
    found = {r.doc_id: (r.items, r.near_items) for r in decontamination.contamination(docs, items, slack=1).collect()}
    assert found == {1: ([], ["i"]), 2: ([], []), 3: (["i"], ["i"])}


def test_line_model_learns_held_out_lines():
    rng = np.random.default_rng(9)

    def sample(size):
        label = np.repeat(rng.integers(0, 2, size), 6)
        good, bad = "It was a fine day. ", "BUY $$$ NOW ### | "
        lines = [good * 3 if kind else bad * 3 for kind in label]
        texts = ["\n".join(lines[n:n + 6]) for n in range(0, len(lines), 6)]
        return quality.read_lines(pa.array(texts)), label

    lines, label = sample(200)
    model = quality.train(lines.features, lines.owner, label)
    lines, label = sample(200)
    assert (model.content(lines) == label).mean() > 0.99


def test_best_label_path():
    model = quality.LineModel(np.eye(1, len(quality.FEATURES))[0], np.array([[1.0, -0.5], [-0.25, 0.5]]))
    rng = np.random.default_rng(10)
    owner = np.repeat(np.arange(20), rng.integers(1, 8, 20))
    features = np.zeros((len(owner), len(quality.FEATURES)))
    features[:, 0] = rng.normal(size=len(owner))
    lines = quality.Lines(*[None] * 5, owner=owner, words=None, features=features)
    found = model.content(lines)
    for n in range(20):
        score = features[owner == n, 0]
        paths = [[int(b) for b in f"{k:0{len(score)}b}"] for k in range(2 ** len(score))]
        value = [score @ path + sum(model.step[a, b] for a, b in zip(path, path[1:], strict=False)) for path in paths]
        assert found[owner == n].tolist() == paths[int(np.argmax(value))]


def test_quality_counts(spark):
    text = "a b c a b c\nline é #$\nline é #$\n\n" + " ".join(f"word{n}." for n in range(60))
    docs = spark.createDataFrame([(10, text, "x"), *((*row, "x") for row in ODD)], DOC + ", kept string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality.judge(docs, quality.fit_line_model(docs, labels)).collect()}
    good = rows[10]
    assert (good.n_words, good.n_symbols, good.n_dup_lines, good.n_repeat_words) == (72, 4, 1, 12)
    assert good.word_chars == len("".join(text.split())) and good.kept and not good.base_failed
    assert all(rows[key].base_failed and not rows[key].kept for key in (1, 2, 3, 4, None))


def test_counts_equal_a_plain_count():
    rng = random.Random(12)
    texts = ["".join(rng.choices(["a", "b", "é", "#", "|", " ", " ", "\t", "\n"], k=rng.randrange(120))) for _ in range(500)]
    # Two long lines that a hash by powers modulo 2^64 can't tell apart.
    signs = "".join("ab"[n.bit_count() % 2] for n in range(2048))
    texts += ["", signs + "\n" + signs.translate(str.maketrans("ab", "ba")), signs + "\n" + signs]
    lines = quality.read_lines(pa.array(texts))
    for n, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        full = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert (lines.n_words[n], lines.word_chars[n], lines.n_symbols[n], lines.n_dup_lines[n], lines.n_repeat_words[n]) == (
            len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(again))


def test_lines_are_judged_by_themselves(spark):
    # Prose and boilerplate made up for the test.
    prose, junk = "It was a fine day and we went out. " * 4, "BUY $$$ | NOW ### | " * 6
    texts = [(n, "\n".join([prose] * 6 if n % 2 else [prose, junk, junk, prose][n // 2 % 2:])) for n in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2, 0) for n, _ in texts], "doc_id long, quality int, toxic int")
    model = quality.fit_line_model(docs, labels)
    lines = quality.read_lines(pa.array(["\n".join([prose, prose, prose, junk, junk])]))
    assert model.content(lines).tolist() == [True, True, True, False, False]


def test_licences_of_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "Released under the MIT License."), (None, "Plain words."), (None, None), (7, "Plain words."),
                                  (7, "Released under the MIT License.")], "doc_id long, text string")
    rows = licences.scan_licences(docs, licences.known_licences(spark)).collect()
    assert sorted((str(r.doc_id), r.text_licence or "") for r in rows) == [
        ("7", ""), ("7", "MIT"), ("None", ""), ("None", ""), ("None", "MIT")]


def test_addresses_with_a_foreign_letter_are_found_whole():
    # Addresses made up for the test; the second letter of the first is Cyrillic.
    text = "Ask j\u0430ne@mail.example.org or ann@mail.example.org dot it is."
    plain = personal_data.plain_spans(text)
    assert [text[a:b] for a, b, _ in personal_data.disguised_spans(text, plain)] == ["j\u0430ne@mail.example.org"]


def test_personal_data_in_plain_and_in_disguise(spark):
    # All identifiers are made up.
    text = ("é Write to ann.lee@mail.example.org, or bob (at) site (dot) example (dot) net. Server 10.0.0.255, not 10.0.0.256; "
            "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 010-7788 or plus one five five five zero one zero "
            "two two three three. Full width: １０.２.３.４")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame([(10, text), *ODD], DOC)).collect()}
    assert [(text[s.start:s.end], s.kind) for s in rows[10].plain] == [
        ("ann.lee@mail.example.org", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"),
        ("+1 (555) 010-7788", "phone")]
    assert {(text[s.start:s.end], s.kind) for s in rows[10].disguised} == {
        ("bob (at) site (dot) example (dot) net", "email"), ("１０.２.３.４", "ip"),
        ("plus one five five five zero one zero two two three three", "phone")}
    assert rows[1].plain == rows[2].plain == rows[None].disguised == []
    clean = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame([(10, text), *ODD], DOC)).collect()}
    assert clean[10].startswith("é Write to [email], or [email]. Server [ip], not 10.0.0.256") and clean[1] is None


@pytest.mark.parametrize("text, kind", [
    # All identifiers are made up.
    ("+1 555 867 five three oh nine", "phone"), ("plus one 555 867 5309", "phone"), ("plus 1 (555) 867-5309", "phone"),
    ("4111 1111 1111 one one one one", "card"), ("jane@mail[dot]com", "email"), ("jane@mail dot com", "email"),
    ("jane[at]mail.com", "email"), ("jane dot doe (at) mail (dot) com", "email"), ("192[.]168[.]0[.]1", "ip"),
    ("192 dot 168 dot 0 dot 1", "ip"), ("one nine two dot one six eight dot zero dot one", "ip"),
    *((f"jane at mail dot {ending}", "email") for ending in ("it", "nl", "ca", "ch", "pl", "jp", "co", "com", "museum"))])
def test_disguises_of_every_part(text, kind):
    assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == [(0, len(text), kind)]
    around = f"So: {text}; and one more."
    assert personal_data.disguised_spans(around, personal_data.plain_spans(around)) == [(4, 4 + len(text), kind)]


@pytest.mark.parametrize("text", ["Meet us at the dot com party", "one or two of 3, four polka dot dresses", "look at one dot",
                                  "Visit us at example dot com", "It is at example dot com"])
def test_plain_prose_is_no_disguise(text):
    assert personal_data.disguised_spans(text, []) == []


@pytest.mark.parametrize("text", ["a" * 200_000 + "@", "1" * 200_000, "1 " * 100_000, "+1" + "." * 200_000, "one " * 50_000,
                                  "(at)" * 50_000, "é" * 200_000, "a at " * 50_000, "a dot " * 50_000, "a dot b" + " " * 200_000,
                                  "1, one" + " " * 200_000 + "plus " * 50_000, "a at b" + " dot b" * 50_000])
def test_hostile_texts_take_linear_time(text):
    plain = personal_data.plain_spans(text)
    assert personal_data.disguised_spans(text, plain) == []


def test_addresses_match_the_plain_pattern():
    rng = random.Random(12)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("ab.@_- 1", k=25))
        assert [s[:2] for s in personal_data.plain_spans(text) if s[2] == "email"] == [m.span() for m in pattern.finditer(text)]


PAGE = """<html><head><title>T</title><script>var a = "</p> words words";</script></head><body>
<nav><a href="/">Home words words words</a></nav><div class="cookie-notice">We use many cookies here today</div>
<{main}><h1>Big&nbsp;news</h1><p>First <b>bo</b>ld &amp; long paragraph of the text.</p>
<aside>Related links and words</aside><p>De.<form>Sign up now</form></p></{main}>
<div id="comments"><p>A reader says a lot of words here, more than the text itself has, again and again.</p></div>
<footer>All words reserved</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, PAGE.format(main="article"), "old"), (2, PAGE.format(main="div"), "old"), (3, None, "old"), (4, "", "old"),
            (5, "no markup at all", "old"), (6, "<nav>only this</nav>", "old"), (7, "<p>open <b>end", "old")]
    source = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in pages.extract_main_text(source, pages.fit_tag_weights(source), ["page_id"]).collect()}
    expected = "Big news First bold & long paragraph of the text. De."
    assert found == {1: expected, 2: expected, 3: "", 4: "", 5: "no markup at all", 6: "", 7: "open end"}


STORY = "<h1>Big news</h1><p>A first long paragraph of the text.</p><p>And a second one.</p>"
STORY_TEXT = "Big news A first long paragraph of the text. And a second one."
READERS = ('<ol class="comment-list"><li><article class="comment-body"><p>A reader says a lot of words here, more than the '
           'text itself has, again and again.</p></article></li><li><article><p>Another reader has even more to say about '
           "it, and goes on and on for many words.</p></article></li></ol>")


@pytest.mark.parametrize("html", [
    f'<div class="content no-sidebar">{STORY}</div>', f'<div class="page has-comments">{STORY}{READERS}</div>',
    f'<div id="related">{STORY}</div>', f'<article class="post">{STORY}</article>{READERS}',
    f'<main><article>{STORY}<div class="ad">Buy this now</div></article>{READERS}</main>', f"<div>{STORY}</div>{READERS}"])
def test_main_text_by_whole_classes(html):
    assert pages.main_text(html, pages.TagWeights({"p": 0.0, "h1": 0.0})) == STORY_TEXT


@pytest.mark.parametrize("box", ["<nav>{}</nav>", "<aside>{}</aside>", "<form>{}</form>", '<div class="related">{}</div>',
                                 '<ul id="menu">{}</ul>', '<div class="ad-banner"><x-very-long-custom-element-name>{}</div>'])
def test_boxes_do_not_cut_an_article(box):
    links = "".join(f'<li><a href="/{n}">link {n} to more</a></li>' for n in range(80))
    html = f"<body><h1>Title here</h1><p>{'Before it. ' * 20}</p>{box.format(links)}<p>{'Short end. ' * 4}</p></body>"
    for weights in (pages.TagWeights({"p": 0.0, "h1": 0.0}), pages.TagWeights({"p": 0.2, "h1": 0.2})):
        assert pages.main_text(html, weights) == " ".join(["Title here", *["Before it."] * 20, *["Short end."] * 4])


def test_marks_cost_what_labelled_pages_show(spark):
    # On these pages a notice belongs to the text, and a banner doesn't.
    row = '<div class="banner">{0}</div><article><p>{0}</p><div class="notice">{0}</div></article>'.format("word " * 900)
    weights = pages.fit_tag_weights(spark.createDataFrame([(row,)] * 4, "html string"))
    html = '<div class="banner">Not this</div><div><p>But this</p><div class="notice">and this too</div></div>'
    assert pages.main_text(html, weights) == "But this and this too"


def test_best_stretch():
    rng = np.random.default_rng(13)
    for _ in range(300):
        scores = rng.integers(-3, 4, rng.integers(0, 12))
        start, end = pages.best_stretch(scores)
        best = max([0, *(scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))])
        assert scores[start:end].sum() == best
