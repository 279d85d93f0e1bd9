"""Chat transcripts for training, without logged snapshots of longer conversations.

Chat systems log a conversation again after every turn, so most logged
conversations are prefixes of longer ones. A running hash over the turns gives
every prefix a fingerprint; a conversation whose own fingerprint is also that
of a longer conversation's prefix adds nothing and is left out before anything
is rendered. Everything runs as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ROLE_ORDER = ("system", "user", "assistant", "tool")
START, END = "<|im_start|>", "<|im_end|>"


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Turn digests with their place in the conversation, exact repeats left out."""
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, ROLE_ORDER)), F.col("role")), F.lit(0))
    digests = turns.select(
        "conv_id", "turn", F.when(rank == 0, len(ROLE_ORDER) + 1).otherwise(rank).alias("rank"),
        F.xxhash64("turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("row_key"),
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("said"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("check"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "rank", "row_key")
    fresh = digests.withColumn("before", F.lag("row_key").over(order)).where("before IS NULL OR before <> row_key")
    return fresh.withColumn("place", F.row_number().over(order))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_snapshots)`` of the conversations that no longer one begins with.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Conversations are compared by the roles and texts of their turns, null
    meaning empty. Of equal ones the smallest id stays, and ``n_snapshots``
    counts the others. Turns are ordered by number, unnumbered ones last, ties
    by role and text; exact repeats of a row count once. Rows without a
    conversation id are ignored.
    """
    placed = _numbered_turns(turns.where("conv_id IS NOT NULL"))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    prefixes = placed.select(
        "conv_id", "place", F.count(F.lit(1)).over(whole).alias("n_turns"),
        F.bit_xor(F.xxhash64("place", "said")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("check", "place", "said")).over(so_far).alias("prefix_check"))
    # Equal conversations collapse first, so that a much-logged one is a single row in the join.
    complete = (prefixes.where("place = n_turns").groupBy("n_turns", "prefix", "prefix_check")
                .agg(F.min("conv_id").alias("conv_id"), (F.count(F.lit(1)) - 1).alias("n_snapshots")))
    longer = prefixes.where("place < n_turns").select(F.col("place").alias("n_turns"), "prefix", "prefix_check").distinct()
    return complete.join(longer, ["n_turns", "prefix", "prefix_check"], "left_anti").select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), "n_snapshots")


def _plain(text: Column) -> Column:
    """The text with turn marks inside it broken up, so that no one can write turns of their own."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(START), F.lit("<| im_start |>")),
                     F.lit(END), F.lit("<| im_end |>"))


def render_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_snapshots, chat)`` of every maximal conversation.

    ``chat`` holds the turns in order, each as ``<|im_start|>role``, a line
    break, the text and ``<|im_end|>``. A null role is written as ``user``.
    """
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, ROLE_ORDER)), F.col("role")), F.lit(0))
    ordered = F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
        F.when(rank == 0, len(ROLE_ORDER) + 1).otherwise(rank).alias("rank"),
        F.xxhash64("turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("row_key"),
        F.concat(F.lit(START), F.coalesce(_plain(F.col("role")), F.lit("user")), F.lit("\n"), _plain(F.col("text")),
                 F.lit(END)).alias("line"))
    kept = maximal_conversations(turns)
    chats = (turns.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.array_sort(F.collect_set(ordered)).alias("lines")))
    return kept.join(chats, "conv_id").select(
        "conv_id", "n_turns", "n_snapshots", F.array_join(F.col("lines.line"), "\n").alias("chat"))
