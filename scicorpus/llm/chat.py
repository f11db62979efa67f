"""Chat formatting: keep the longest log of each conversation and render it as text.

Chat services log a conversation again after each turn, so most logs are the beginning of a
longer one.  Each turn gets the hash of all turns up to it, rolled forward turn by turn.  A
log whose last hash is also the hash of an earlier turn of another log is such a beginning,
and an anti-join removes it.  Only the remaining logs are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..sources.tables import read_table
from .tables import Scratch

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, last`` and the 128-bit hash ``h1, h2`` of the log so far.

    Turns are in order of ``turn``, then role and text; nulls come first.  A row that repeats
    the one before it in every column counts once.
    """
    log = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = F.lit(True)
    for name in ("turn", "role", "text"):
        same = same & F.col(name).eqNullSafe(F.lag(name).over(log))
    rows = (turns.select("conv_id", "turn", "role", "text")
            .withColumn("repeat", same & (F.row_number().over(log) > 1)).where("not repeat")
            .withColumn("position", F.row_number().over(log))
            .withColumn("last", F.lead("position").over(log).isNull()))
    said = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    so_far = log.rowsBetween(W.unboundedPreceding, W.currentRow)
    return rows.select(
        "conv_id", "position", "role", "text", "last",
        F.bit_xor(F.xxhash64(*said)).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *said)).over(so_far).alias("h2"))


def maximal_logs(rows: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the logs that no longer log continues.

    Of identical logs the one with the smallest ``conv_id`` stays.
    """
    whole = (rows.where("last").groupBy("h1", "h2", F.col("position").alias("n_turns"))
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    begun = rows.where("not last").select("h1", "h2", F.col("position").alias("n_turns")).distinct()
    return whole.join(begun, ["h1", "h2", "n_turns"], "left_anti").select("conv_id", "n_turns", "n_copies")


def render(rows: DataFrame, logs: DataFrame) -> DataFrame:
    """One text per log: each turn between markers, with its role on the first line.

    Markers inside a turn get a space, so that no text can pass for a turn.
    """
    def plain(name):
        return F.replace(F.coalesce(F.col(name), F.lit("")), F.lit("<|im_"), F.lit("<| im_"))

    turn = F.concat(F.lit(TURN_START), plain("role"), F.lit("\n"), plain("text"), F.lit(TURN_END + "\n"))
    kept = logs.select(F.col("conv_id").alias("kept_id"), "n_turns", "n_copies")
    return (rows.select("conv_id", "position", turn.alias("said"))
            .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.sort_array(F.collect_list(F.struct("position", "said"))).alias("turns"))
            .select("conv_id", "n_turns", "n_copies",
                    F.array_join(F.col("turns.said"), "").alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Collapse logged snapshots and render what remains: ``conv_id, n_turns, n_copies, text``.

    Needs ``conv_id, turn, role, text``, any of which may be null; other columns are ignored.
    Rows without a ``conv_id`` form one conversation.  A null role or text renders as empty.
    ``n_copies`` counts identical logs.  An empty table gives no rows.
    """
    scratch = Scratch(turns.sparkSession, "chat")
    rows = scratch.keep(prefix_hashes(turns), "turns")
    return render(rows, maximal_logs(rows))


def format_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversations table as chat-formatted training texts, snapshots collapsed."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
