"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target in words.  The ratio of target to size says how often each of its
documents should appear: a whole number of times, plus once more with the fractional part as
probability.  Independent draws would miss the target by chance.  The cube method moves the
probabilities of a few documents at a time along directions that change neither the expected
number of words nor the expected number of documents, until each is 0 or 1.  Each group of
documents leaves at most two undecided; these meet in further groups.  The last two of a source
may be long, so a few others of the last group change sides to bring its words to the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..session import ship_package
from .tables import Scratch, documents, pick_rows, text_or_empty, with_row_keys

#: weights of the sources in order of their names, repeated as needed
WEIGHTS = (5, 2, 1)
#: size of the mix as a share of the corpus, and the most that a source may be repeated
MIX_SHARE, MAX_REPEAT = 1.5, 2.0
#: documents whose probabilities one task moves together
GROUP_DOCUMENTS = 1_000
#: documents that a group leaves undecided
LEFT_OVER = 20
EPSILON = 1e-9


def n_words(text: str = "text"):
    """Runs of characters other than white space; a null text has none."""
    return F.regexp_count(text_or_empty(text), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = MIX_SHARE, most: float = MAX_REPEAT) -> DataFrame:
    """``source, source_size, target`` from documents with ``source`` and ``size``.

    Sources take ``weights`` in order of their names by code point, null last, and divide
    ``share`` of all words.  A target stops at ``most`` times the size of its source, and what
    is left over is shared again by weight until no target is above.
    """
    names = W.orderBy(F.col("source").cast("binary").asc_nulls_last())
    nth = (F.row_number().over(names) - 1) % len(weights)  # one row per source
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (nth + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(most)))
    sources = Scratch(sizes.sparkSession, "mix-targets").keep(sources, "sources")
    level, capped = 0.0, -1
    while True:  # each turn caps at least one more source
        above = F.col("weight") * level > F.col("cap") if level else F.lit(False)
        sums = sources.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("capped"),
                           F.sum(F.when(above, F.col("cap")).otherwise(0.0)).alias("fixed"),
                           F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("free")).first()
        if sums.capped == capped or not sums.free:
            break
        capped, level = sums.capped, (share * sums.all - sums.fixed) / sums.free
    return sources.select("source", "source_size",
                          F.least(F.col("weight") * level, "cap").alias("target"))


def flight(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Move chances to 0 or 1 and keep both their sum and their sum weighted by size.

    Three undecided documents always allow a move: their chances change along the one
    direction that the two sums don't notice, until one of them is decided.
    """
    chance = np.where(chance < EPSILON, 0.0, np.where(chance > 1 - EPSILON, 1.0, chance))
    undecided: list[int] = []
    for i in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        undecided.append(i)
        while len(undecided) == 3:
            a, b, c = (float(size[j]) for j in undecided)
            direction = (b - c, c - a, a - b)
            if not any(direction):
                direction = (1.0, -1.0, 0.0)
            step = min((1 - chance[j]) / d if d > 0 else chance[j] / -d
                       for j, d in zip(undecided, direction, strict=True) if d)
            for j, d in zip(undecided, direction, strict=True):
                chance[j] += step * d
                if chance[j] < EPSILON or chance[j] > 1 - EPSILON:
                    chance[j] = round(chance[j])
            undecided = [j for j in undecided if 0 < chance[j] < 1]
    return chance


def landing(size: np.ndarray, chance: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Decide the last documents, then correct the number of words that this costs or adds.

    ``start`` holds the chances before the flight.  Those documents that were undecided then may
    change sides, the one that helps most first, until none brings the words closer to the
    expected number.
    """
    moving = np.flatnonzero((start > 0) & (start < 1))
    taken = np.round(chance)
    off = float(size @ taken - size @ start)
    while len(moving):
        change = np.where(taken[moving] > 0, -size[moving], size[moving])
        best = int(np.argmin(np.abs(off + change)))
        if abs(off + change[best]) > abs(off) - 0.5:
            break
        taken[moving[best]] = 1 - taken[moving[best]]
        off += float(change[best])
    return taken


def _decide(group: pd.DataFrame) -> pd.DataFrame:
    """Move the chances of a group; the only group of a source is settled.

    Other groups leave some documents of all but the greatest sizes for the last one to choose from.
    """
    group = group.sort_values(["draw", "row"], ignore_index=True)
    size, start = group["size"].to_numpy(), group["chance"].to_numpy()
    if group["parts"].iat[0] == 1:
        group["chance"] = landing(size, flight(size, start), start)
        return group
    left = np.flatnonzero((size > 0) & (start > 0) & (start < 1))
    left = left[np.argsort(size[left], kind="stable")]
    left = left[np.unique(np.linspace(0, 0.9 * len(left), LEFT_OVER, endpoint=False).astype(int))] if len(left) else left
    moving = np.setdiff1d(np.arange(len(size)), left)
    chance = start.copy()
    chance[moving] = flight(size[moving], start[moving])
    group["chance"] = chance
    return group


def sample_mix(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``row, extra``: whether each row of ``row, draw, source, size, rate`` appears once more than its rate's whole part.

    ``draw`` stands for the document itself, so that the mix doesn't depend on how a table is split.
    """
    ship_package(rows.sparkSession)
    schema = "row long, source string, size long, chance double, draw long, parts long, part long"
    whole = F.floor(F.col("rate") + EPSILON)
    moving = rows.select("row", "source", "size", F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("chance"), "draw")
    settled, turn = [], 0
    while True:
        counts = scratch.keep(moving.groupBy("source").agg(
            F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("parts")), f"counts{turn}")
        most = counts.agg(F.max("parts")).first()[0] or 1
        counts = counts.select(F.col("source").alias("of"), "parts")
        dealt = moving.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        dealt = dealt.withColumn("part", F.pmod(F.xxhash64("draw", F.lit(turn)), "parts"))
        moved = scratch.keep(dealt.groupBy("source", "part")
                             .applyInPandas(_decide, schema).drop("part", "parts"), f"turn{turn}")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(moved.where(~open_))
        if most == 1:
            break
        moving, turn = moved.where(open_), turn + 1
    decided = settled[0]
    for part in settled[1:]:
        decided = decided.unionByName(part)
    return decided.select("row", F.col("chance").cast("long").alias("extra"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                  share: float = MIX_SHARE, most: float = MAX_REPEAT) -> DataFrame:
    """How often each document appears in a mix whose sources have the given weights.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Documents without a
    source form one source, the last.  Texts without words have size 0 and take no words.
    Repeated rows are drawn one by one, and an empty table gives no rows.  The same table gives
    the same mix each time.

    Returns ``doc_id, size, source_size, target, times, taken``; ``taken`` is ``times * size``.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), n_words().alias("size"),
                       F.xxhash64("doc_id", "text").alias("draw"))
    rows = scratch.keep(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    targets = scratch.keep(source_targets(rows, weights, share, most), "targets")
    named = targets.withColumnRenamed("source", "of")
    rated = (rows.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("rate", F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(most))), F.lit(0.0))))
    rated = scratch.keep(rated, "rated")
    extra = sample_mix(rated.select("row", "draw", "source", "size", "rate"), scratch)
    times = F.floor(F.col("rate") + EPSILON) + F.col("extra")
    return rated.join(extra, "row").select(
        "doc_id", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns kept."""
    rows = with_row_keys(docs)
    times = (mix_documents(rows.select(F.col("_row").alias("doc_id"), "text", "source"))
             .groupBy(F.col("doc_id").alias("_row"))
             .agg(F.count("*").alias("_n"), F.sum("times").cast("int").alias("_times")).where("_times > 0"))
    return (pick_rows(rows, times).withColumn("_times", F.explode(F.sequence(F.lit(1), "_times")))
            .select(*docs.columns))


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table mixed to its source weights."""
    return mix_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "times")
