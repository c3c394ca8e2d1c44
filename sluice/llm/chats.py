"""Chat logs as training text, keeping only the longest snapshot of each conversation.

A logger that stores a conversation after every turn leaves all its beginnings behind.  Running
sums of turn hashes identify every beginning; conversations that are a beginning of a longer one
are dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.llm.frames import table

#: Turns summed in one step; a longer conversation is summed block by block.
BLOCK_TURNS = 512
#: Marks around a turn. Where a text holds them itself, they lose their bars.
START, END = "<|im_start|>", "<|im_end|>"


def _turn_hash() -> Column:
    """128 bits of a turn's number, role and text, as a sum that cannot overflow."""
    parts = [F.struct("turn", "role", "text")]
    high, low = F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)
    return F.struct(high.cast("decimal(38,0)").alias("a"), low.cast("decimal(38,0)").alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that no longer one begins with; of equals the smallest id.

    ``turns`` has conv_id, turn, role and text.  Rows that repeat exactly count once.
    """
    turns = turns.distinct().withColumn("h", _turn_hash())
    steps = turns.groupBy("conv_id", "turn").agg(F.sum("h.a").alias("a"), F.sum("h.b").alias("b"), F.count("*").alias("n"))
    steps = steps.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    sums = [F.sum(c).alias(c) for c in ("a", "b", "n")]
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").agg(*sums)
    blocks = blocks.select(
        "conv_id", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}0") for c in ("a", "b", "n")],
        F.sum("n").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = steps.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "n_turns", *[(F.sum(c).over(inside) + F.col(f"{c}0")).alias(c) for c in ("a", "b", "n")]
    )
    whole = prefixes.where("n = n_turns").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("n < n_turns").select("n", "a", "b").distinct()
    return whole.join(begun, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def chat_texts(
    turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(id, n_turns, text): one training text per conversation that no longer conversation begins with.

    Turns are ordered by number, then role and text.  A null number counts as after the last, a null
    role as ``user``, a null text as empty; exact repeats of a row count once; rows with a null id
    belong to no conversation and are left out.  Marks of the format inside a text lose their bars,
    so that no text can open or close a turn.  Other columns are ignored.
    """
    turns = turns.select(
        F.col(id_col).alias("conv_id"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(2**62)).alias("turn"),
        F.coalesce(F.trim(F.col(role_col)), F.lit("user")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL")
    role, text = (F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<$1>") for c in ("role", "text"))
    kept = turns.distinct().join(maximal_conversations(turns), "conv_id")
    rendered = F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", rendered.alias("line"))))
    texts = kept.groupBy("conv_id", "n_turns").agg(F.array_join(F.transform(ordered, lambda t: t["line"]), "").alias("text"))
    return texts.withColumnRenamed("conv_id", id_col)


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return chat_texts(table(spark, data_dir, "conversations"))
