"""Exact duplicates, found with two Bloom filters so that rows without a copy never shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landward.llm.staging import stage

#: Bits of a text's hash that number its cell in the first filter.
CELL_BITS = 40
#: Parts of the second filter, of 32,768 bits each. It goes to all tasks, so its size is fixed; if
#: very many texts have copies it fills up, and rows without any shuffle as well.
PARTS = 2048
#: A group with more than this share of all possible copies is joined without a shuffle.
LARGE = 1e-3

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def normal_form(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _cell(form: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(form), 64 - CELL_BITS)


def _places(cell: Column) -> tuple[Column, list[Column]]:
    """A cell's part of the second filter, and its three bits there."""
    drawn = F.xxhash64(cell)
    return F.pmod(drawn, F.lit(PARTS)), [F.shiftright(drawn, shift).bitwiseAND(F.lit(32767)) for shift in (15, 30, 45)]


def repeat_filter(docs: DataFrame, text: Column) -> DataFrame:
    """(part, bits): a Bloom filter of the texts that possibly occur more than once.

    The first filter has one cell for each value of the leading bits of a hash, kept as rows so
    that it spreads over the cluster; a task sends each cell that its texts hit once. Cells hit
    twice or more enter the second filter.
    """
    hit = docs.select(_cell(normal_form(text)).alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    part, bits = _places(F.col("cell"))
    return (hit.select(part.alias("part"), F.explode(F.array(*bits)).alias("bit")).repartition("part")
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))


def _holds(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs with keep_id, group_size, kept and text_sha256 for every row.

    Texts are equal if they are after deleting ASCII white space; null and empty texts are equal
    too. Of equal texts the row with the most characters stays, then that with the smallest key,
    a null key coming last; of rows alike in all this, one. keep_id is the key of the row that
    stays, `kept` says whether this is it, and text_sha256 is the hex digest of the text without
    white space. `keep` names the columns to carry along, all by default; those with the name of
    a result are replaced. docs is read three times, so it should be a stored table.
    """
    carried = [c for c in (docs.columns if keep is None else keep) if c.lower() not in RESULTS]
    body, own = F.col(f"`{text}`"), F.col(f"`{key}`")
    part, bits = _places(_cell(F.col("form")))
    repeats = stage(repeat_filter(docs, body), "repeat-filter")
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), own.alias("key"),
                        F.coalesce(F.length(body), F.lit(0)).alias("length"), normal_form(body).alias("form"))
            .withColumn("part", part).join(F.broadcast(repeats), "part", "left"))
    known = F.coalesce(_holds(F.col("bits"), bits[0]) & _holds(F.col("bits"), bits[1]) & _holds(F.col("bits"), bits[2]),
                       F.lit(False))
    digest = F.sha2("form", 256).alias("digest")
    single = rows.filter(~known).select("row.*", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                        F.lit(True).alias("kept"), digest.alias("text_sha256"))

    # Stored, so that a row keeps its number.
    several = stage(rows.filter(known).select("row", "key", "length", digest, F.monotonically_increasing_id().alias("number")),
                    "possible-copies")
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("key").isNull().alias("unnamed"), "key", "number")
    groups = several.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("size"))
    large = F.broadcast(groups.filter(F.col("size") > several.count() * LARGE))  # at most 1 / LARGE groups
    joined = several.join(large, "digest").unionByName(several.join(large, "digest", "left_anti").join(groups, "digest"))
    return single.unionByName(joined.select(
        "row.*", F.col("first.key").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("number") == F.col("first.number")).alias("kept"), F.col("digest").alias("text_sha256")))
