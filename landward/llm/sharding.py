"""Deal documents into shards of nearly equal size; equal texts stay together."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from landward.llm.staging import stage
from landward.llm.textmap import task_count

#: Bundles that small groups are gathered in, and the most groups that are scheduled alone.
BUNDLES = 1 << 16
#: Rows that are numbered together.
CELL_ROWS = 100_000


def longest_first(sizes: list[tuple[int, tuple]], shards: int) -> dict[tuple, int]:
    """Shard of each (size, key): from large to small, each goes to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, key in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every document.

    A document's size is its UTF-8 bytes plus one; a null text has none. Documents of equal
    text form a group. The largest groups and BUNDLES bundles of all others, dealt by a
    hash of the text, are scheduled longest first, so what is scheduled is bounded at any
    corpus size and no bundle weighs more than a few hundred-thousandths of a large corpus.
    A group larger than a shard's fair share fills a shard alone. Slots number a shard's
    documents from 0 without gaps. Repeated keys get a slot each.
    """
    rows = stage(docs.select(
        F.col(f"`{key}`").alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("group")), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    alone = F.col("size") > total / BUNDLES  # true of fewer than BUNDLES groups
    units = (groups.select(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle_of("group")).alias("unit"),
                           "size")
             .groupBy("alone", "unit").agg(F.sum("size").alias("size")).toArrow())
    sizes = zip(units["size"].to_pylist(), zip(units["alone"].to_pylist(), units["unit"].to_pylist(), strict=True),
                strict=True)
    placed = longest_first(list(sizes), shards)

    def shards_of(is_alone: bool, key: str, shard: str) -> DataFrame:
        chosen = {unit: at for (own, unit), at in placed.items() if own == is_alone}
        return docs.sparkSession.createDataFrame(pa.table({
            key: pa.array(chosen, pa.int64()), shard: pa.array(chosen.values(), pa.int32())}))

    dealt = (rows.withColumn("bundle", bundle_of("group"))
             .join(F.broadcast(shards_of(True, "group", "own")), "group", "left")
             .join(F.broadcast(shards_of(False, "bundle", "shared")), "bundle", "left")
             .select("key", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))
    return number_slots(dealt, count).withColumnRenamed("key", key)


def bundle_of(group: str) -> Column:
    return F.pmod(F.col(group), F.lit(BUNDLES))


def number_slots(dealt: DataFrame, count: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in cells of bounded size."""
    cells = task_count(count, CELL_ROWS)
    spread = dealt.withColumn("cell", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(cells)))
    sizes = spread.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = W.partitionBy("shard").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    order = W.partitionBy("shard", "cell").orderBy("key", "text_crc32")
    return (spread.withColumn("rank", F.row_number().over(order) - 1).join(offsets, ["shard", "cell"])
            .withColumn("slot", (F.col("before") + F.col("rank")).cast("long")).drop("cell", "rank", "before"))
