"""Format conversations as training text with Spark expressions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The marks around the turns of a formatted conversation.

    A block is `open`, a role, `says`, texts joined by `more`, and `close`. Turns of one role
    in a row share a block.
    """

    open: str = "<|turn|>"
    says: str = "<|says|>"
    more: str = "<|more|>"
    close: str = "<|end|>"


#: Control strings, of this template or other common ones, that a text must not pass on as such.
#: Any number of backslashes after the first character counts as an escaped control string.
CONTROL = r"([<\[])(\\*)(\||/?s>|<SYS>>|</SYS>>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|<SYS>>|</SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, template: Template | None = None, learn: str = "assistant",
                         key: str = "conv_id") -> DataFrame:
    """(key, segments, text): one row per conversation.

    `turns` has the columns key, turn, role and text. Turns are sorted by number, then role
    and text, so repeated rows stay and come out in one order; a null number comes first; a
    null text or role is empty. `text` is the formatted conversation and `segments` the
    same text in pieces (text, learn), where learn marks what a model should learn to
    write: the texts of the role `learn`, without any marks. A conversation is one value,
    so its turns come together in one task; Spark combines nothing else there.
    """
    template = template or Template()
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, learned: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (F.lit(learned) if isinstance(learned, bool) else learned).alias("learn"))

    def formatted(turn: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        head = F.concat(F.lit(template.open), escape(turn["role"]), F.lit(template.says))
        return F.array(
            piece(F.when(before.eqNullSafe(turn["role"]), F.lit(template.more)).otherwise(head)),
            piece(escape(turn["text"]), turn["role"] == learn),
            piece(F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(template.close))))

    segments = F.flatten(F.transform("turns", formatted))
    return (sorted_turns.select(key, segments.alias("segments"))
            .withColumn("text", F.array_join(F.col("segments.text"), "")))


def read_turns(text: Column, template: Template | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    template = template or Template()

    def split(value: Column, mark: str) -> Column:
        return F.split(value, rf"\Q{mark}\E", -1)

    def block(value: Column) -> Column:
        halves = split(F.substring(value, len(template.open) + 1, 2**31 - 1), template.says)
        return F.transform(split(halves[1], template.more), lambda said: F.struct(
            unescape(halves[0]).alias("role"), unescape(said).alias("text")))

    blocks = F.filter(split(text, template.close), lambda value: value != "")
    return F.flatten(F.transform(blocks, block))


def learned_text(segments: Column) -> Column:
    """All text that a model should learn to write, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
