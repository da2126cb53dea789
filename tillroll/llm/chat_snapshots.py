"""Chat formatting: collapse logged snapshots of growing conversations, then render.

Chat logs often hold a conversation several times, each copy a few turns longer.
A hash over all turns so far identifies every prefix; a conversation whose full
hash is a prefix of a longer one is left out by an anti-join, and of equal ones
the smallest conv_id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import cut_lineage
from tillroll.sources.tables import read_parquet_table

TURN_BLOCK = 1000


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, turn, and ``n`` and ``h``: number and hash of the conversation's rows up to that turn.

    The hash combines turn number, role and text of each row. It is summed up
    within blocks of turns and over the blocks, so a huge conversation is spread
    over many tasks.
    """
    each = (turns.groupBy("conv_id", "turn").agg(F.count("*").alias("n"),
                                                 F.bit_xor(F.xxhash64("turn", "role", "text",
                                                                      F.col("role").isNull(), F.col("text").isNull()))
                                                 .alias("h"))
            .withColumn("block", F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-1))))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (each.groupBy("conv_id", "block").agg(F.sum("n").alias("n"), F.bit_xor("h").alias("h"))
              .select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                      F.coalesce(F.bit_xor("h").over(before), F.lit(0)).alias("h_before")))
    upto = (Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    return (each.withColumn("n", F.sum("n").over(upto)).withColumn("h", F.bit_xor("h").over(upto))
            .join(blocks, ["conv_id", "block"])
            .select("conv_id", "turn", (F.col("n") + F.col("n_before")).alias("n"),
                    F.col("h").bitwiseXOR(F.col("h_before")).alias("h")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``n`` rows of the conversations that are no prefix of another one."""
    prefixes = cut_lineage(turn_prefixes(turns))
    length = prefixes.groupBy("conv_id").agg(F.max("n").alias("length"))
    prefixes = prefixes.join(length, "conv_id")
    whole = prefixes.where("n = length").groupBy("n", "h").agg(F.min("conv_id").alias("conv_id"))
    extended = prefixes.where("n < length").select("n", "h").distinct()
    return whole.join(extended, ["n", "h"], "left_anti").select("conv_id", "n")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its markers; marker-like text inside is broken up by a space."""
    def safe(value: Column) -> Column:
        return F.replace(value, F.lit("<|"), F.lit("< |"))

    return F.concat(F.lit("<|im_start|>"), F.coalesce(safe(role), F.lit("unknown")), F.lit("\n"),
                    F.coalesce(safe(text), F.lit("")), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), rendered turn by turn.

    Returns conv_id, turn, role, rendered and n_turns (rows of the conversation);
    the conversation's text is ``rendered`` in order of turn, one row each so that
    no conversation has to fit into one task. Exactly repeated rows count once.
    Rows with a NULL turn come first, a NULL role is rendered as unknown and a NULL
    text as empty. Turns with a NULL conv_id are one conversation. Conversations match only if their turns are numbered alike.
    """
    # Unlike a NULL, a struct that holds one equals itself in joins; it sorts after all ids.
    conversation = F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id").alias("conv_id")
    turns = turns.select(conversation, "turn", "role", "text").distinct()
    kept = maximal_conversations(turns).withColumnRenamed("n", "n_turns")
    return turns.join(kept, "conv_id").select(
        "conv_id.conv_id", "turn", "role", render_turn(F.col("role"), F.col("text")).alias("rendered"), "n_turns")


def chat_training_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``conversations`` table collapsed and rendered."""
    return format_conversations(read_parquet_table(spark, tables_dir, "conversations"))
