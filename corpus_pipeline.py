"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the docs of the next. All but the last return the columns of
`documents`, with the rows and texts that their operator leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landward.llm import decontamination, packing, personal_data, quality, simhash
from landward.llm.queries import control_strings, vocabulary
from landward.llm.staging import number_rows, stage
from landward.session import read_table

#: Numbers the rows of a stage's input: a doc_id may be null or stand in several rows.
ROW = "__row"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    whole = docs.select(F.struct("*").alias(ROW), "text")  # so that no column is taken for one of the results
    return quality.judge(whole, model, keep=[ROW]).filter("kept").select(f"{ROW}.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, or any if none has one."""
    rows = number_rows(docs, ROW)
    # Sorts by doc_id with nulls last; the row number tells apart rows that share one.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    found = simhash.near_duplicates(rows.select(place.alias("place"), "text"), width=3, radius=3, key="place")
    first = found.filter(F.col(f"place.{ROW}") == F.col(f"component_id.{ROW}")).select(f"place.{ROW}")
    return rows.join(first, ROW, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item, nor a shorter item whole."""
    rows = number_rows(docs, ROW)
    found = decontamination.contamination(rows, read_table(spark, data_dir, "benchmark"), key=ROW)
    return rows.join(found.filter("n_hit > 0").select(ROW), ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the name of its kind in place of each piece of personal data."""
    return personal_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), capacity=2048,
                                  control=control_strings("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
