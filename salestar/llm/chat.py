"""Chat logs as training texts, without the snapshots that longer logs repeat.

A chat service often logs a conversation anew after every turn. Each log is
then the beginning of the next. A rolling hash of the turns identifies every
beginning of every conversation; a conversation whose whole hash is among the
beginnings of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def complete_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns) of the conversations that no longer one continues.

    ``turns`` has conv_id, turn, role and text, and comes back as an array of
    (role, text) in order of ``turn``. Of conversations with the same turns,
    the smallest conv_id stays. A turn that is logged twice counts once; turns
    of equal number are ordered by role and text. A NULL role is ``unknown``, a
    NULL text empty, and a NULL turn number comes first. Turns without conv_id belong
    to no conversation and are left out. Other columns are ignored; an
    empty table gives no conversations.
    """
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("n", F.row_number().over(order))
    # Each turn is hashed with its place, so combining the hashes in any order stands for the sequence.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = placed.withColumns(
        {
            "hash_a": F.bit_xor(F.xxhash64("n", "role", "text")).over(so_far),
            "hash_b": F.bit_xor(F.xxhash64(F.lit("b"), "text", "role", "n")).over(so_far),
        }
    )
    last = F.max_by(F.struct("hash_a", "hash_b"), "n")
    whole = rolled.groupBy("conv_id").agg(
        F.max("n").alias("n_turns"),
        last.alias("hash"),
        F.sort_array(F.collect_list(F.struct("n", "role", "text"))).alias("turns"),
    ).select("conv_id", F.col("n_turns").alias("n"), "hash.*", "turns")
    key = ["n", "hash_a", "hash_b"]
    longest = F.max("n").over(Window.partitionBy("conv_id"))
    beginnings = rolled.withColumn("longest", longest).filter("n < longest").select(key).distinct()
    first = whole.groupBy(key).agg(F.min("conv_id").alias("conv_id")).join(beginnings, key, "left_anti")
    kept = whole.join(first.select("conv_id"), "conv_id", "left_semi")
    return kept.select("conv_id", F.col("n").alias("n_turns"), F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """Adds ``text``: every turn of the array ``turns`` between its markers, one after the other.

    ``<|`` inside a role or text is written ``< |``, so no turn can forge a marker.
    """
    turn = (
        f"concat('{TURN_START}', replace(t.role, '<|', '< |'), '\\n', replace(t.text, '<|', '< |'), '{TURN_END}\\n')"
    )
    return conversations.withColumn("text", F.expr(f"array_join(transform(turns, t -> {turn}), '')"))


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training text for each complete conversation of the ``conversations`` table."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    return render(complete_conversations(turns)).select("conv_id", "n_turns", "text")
