"""The corpus jobs over landed tables: each reads `<data_dir>/<table>.parquet` whole."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landward.llm import (
    chat, copies, decontamination, licences, packing, pages, personal_data, prefix_tree, quality, repeats, sharding, simhash,
)
from landward.llm.staging import stage
from landward.session import read_table


def vocabulary(name: str) -> bytes:
    """A tokenizer file's content, read where the job is started, from the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def control_strings(name: str) -> dict[str, int]:
    """The strings that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    added = json.loads(vocabulary(name))["added_tokens"]
    if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{name} adds strings that also depend on the text around them")
    return {token["content"]: token["id"] for token in added}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"), width=10, slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), ranks, capacity=2048,
                                    control=control_strings("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, and whether the base rule and its content lines let it stay."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.judge(docs, model, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 16 of nearly equal size, and the place in it of each document."""
    dealt = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted text."""
    done = chat.format_conversations(turns)
    said = F.transform(chat.read_turns(F.col("text")),
                       lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = chat.learned_text(F.col("segments"))
    return done.select("conv_id", F.size(said).cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, or states in a line of its own."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"), licences.known_licences(spark))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the plain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    rank = {kind: n for n, kind in enumerate(personal_data.KINDS)}

    def joined(spans: Column) -> Column:
        order = F.create_map(*[F.lit(x) for item in rank.items() for x in item])
        spans = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"],
                                                                   s["kind"])))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.array_remove(F.col("plain.kind"), kind)).alias(kind) for kind in rank]
    counts = [(F.size("plain") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(rank, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("plain")), 256).alias("base_sha256"),
                        joined(F.concat("plain", "disguised")).alias("spans"),
                        F.size("disguised").cast("long").alias("n_disguised"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    source = read_table(spark, data_dir, "pages")
    found = pages.extract_main_text(source, pages.fit_tag_weights(source), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand elsewhere too."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with its text stays, and how many there are."""
    return copies.mark_copies(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def conversation_tree(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of the tree of conversation beginnings, with a digest of the conversations that end at each."""
    paths = stage(prefix_tree.conversation_paths(turns, ids), "paths")
    ends = prefix_tree.end_digests(paths)
    return prefix_tree.prefix_tree(paths).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
