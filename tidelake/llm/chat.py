"""Chat formatting: keep the longest log of each conversation, and render it as training text.

Chat logs often hold a conversation many times, once after every turn. Each log gets a rolling hash
over its turns; a log whose whole hash is the hash of a beginning of another log is a snapshot of
that one. Anti-joins leave the logs that no other continues, and these are rendered.

A turn's hash covers its number, role and text, so logs must agree in all of them. Of equal logs the
one with the least conv_id stays. Repeated rows are one row; different messages with one turn number
all stay, ordered by role and text. Null roles and texts read as empty, a null turn comes before all
others, and rows without a conv_id belong to no conversation and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.stages import stored

TURNS_PER_PART = 1000  # turns of a conversation that one task hashes
HASHES = ("h1", "h2")  # 128 bits together


def _messages(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _rolled(hashes: tuple[str, ...], window: Window | None = None) -> list[Column]:
    """The hashes of several turns as one, in any order."""
    totals = [F.bit_xor(name) for name in hashes]
    return [F.coalesce(total.over(window) if window else total, F.lit(0)).alias(name) for total, name in zip(totals, hashes)]


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id) of the logs that are neither a beginning nor a copy of another one.

    A conversation's rolling hash is put together from parts, so none has to fit into one task.
    """
    hashed = [F.xxhash64(F.lit(seed), "turn", "role", "text").alias(name) for seed, name in enumerate(HASHES)]
    turns = _messages(conversations).select("conv_id", "turn", *hashed).distinct().groupBy("conv_id", "turn").agg(*_rolled(HASHES))
    turns = stored(turns.withColumn("part", F.floor(F.col("turn") / TURNS_PER_PART)), "turn-hashes")
    parts = turns.groupBy("conv_id", "part").agg(*_rolled(HASHES))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before_part = parts.select("conv_id", "part", *(column.alias(f"{name}_before") for column, name in zip(_rolled(HASHES, earlier), HASHES)))
    earlier = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    rolling = turns.select("conv_id", "part", *_rolled(HASHES, earlier)).join(before_part, ["conv_id", "part"])
    # What came before each turn: every beginning of a log but its whole.
    beginnings = rolling.select(*(F.col(name).bitwiseXOR(F.col(f"{name}_before")).alias(name) for name in HASHES)).distinct()
    whole = turns.groupBy("conv_id").agg(*_rolled(HASHES)).groupBy(*HASHES).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(beginnings, list(HASHES), "left_anti").select("conv_id")


def render(conversations: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """(conv_id, part, n_messages, text): each conversation as one text, part 0.

    With turns_per_part, conversations that are too long for one text come in parts of so many turn
    numbers; messages without a turn number are in part 0. Markers inside a message are text like any
    other; encode them as such, without special tokens.
    """
    messages = _messages(conversations).distinct()
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part) if turns_per_part else F.lit(0).cast("long")
    grouped = messages.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    written = F.transform("messages", lambda m: F.concat(F.lit("<|im_start|>"), m["role"], F.lit("\n"), m["text"], F.lit("<|im_end|>\n")))
    return grouped.select("conv_id", "part", F.size("messages").cast("long").alias("n_messages"), F.array_join(written, "").alias("text"))


def format_chats(conversations: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """The longest log of every conversation, rendered."""
    maximal = stored(maximal_conversations(conversations), "maximal-conversations")
    return render(conversations.join(maximal, "conv_id", "left_semi"), turns_per_part)


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations without snapshots and copies, as training text."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
