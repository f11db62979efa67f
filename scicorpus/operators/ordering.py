"""Order-dependent operators that stay distributed.

Two building blocks need the rows of a group in a total order, where a group (a batch
of records, a shard of lines) can hold a third of all rows:

* ``dense_rank_within`` numbers rows 0, 1, 2, ... inside each group;
* ``next_fit_shards`` packs records into numbered shards under a byte cap by next-fit.

Neither sends a group to one task.  Rows are range-partitioned on (group, order) so that
each task holds a contiguous, sorted slice; the slice is written once (fixing the range
bounds and cutting lineage).  Running sums over a group then need one number per slice from
the slices before it, and both operators are built from such sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize

PID = "_seg_pid"
MID = "_seg_mid"


def _ranged(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn(PID, F.spark_partition_id())
              .withColumn(MID, F.monotonically_increasing_id()))
    return materialize(ranged, path)


def dense_rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      out_col: str, scratch: str) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row in its group by ``order_cols``.

    ``order_cols`` must be unique within a group.  With no ``group_cols`` the numbering is
    global.
    """
    keys = list(group_cols) + list(order_cols)
    tmp = _ranged(df, keys, scratch)
    seg = tmp.groupBy(PID, *group_cols).agg(F.count(F.lit(1)).alias("_seg_n"),
                                            F.min(MID).alias("_seg_m0"))
    window = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(
        Window.unboundedPreceding, -1)
    seg = seg.withColumn("_seg_off", F.coalesce(F.sum("_seg_n").over(window), F.lit(0)))
    out = tmp.join(seg.drop("_seg_n"), [PID, *group_cols])
    out = out.withColumn(out_col, (F.col("_seg_off") + F.col(MID) - F.col("_seg_m0")).cast("bigint"))
    return out.drop(PID, MID, "_seg_off", "_seg_m0")


def _running_sums(slices: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the sum of each value over the rows of group ``g`` up to and with this one.

    ``slices`` comes from ``_ranged`` with ``g`` as its first key.
    """
    earlier = Window.partitionBy("g").orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(PID, "g").orderBy(MID).rowsBetween(Window.unboundedPreceding, 0)
    sums = slices.groupBy(PID, "g").agg(*(F.sum(value).alias(name) for name, value in values.items()))
    sums = sums.select(PID, "g", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}")
                                   for name in values))
    return slices.join(sums, [PID, "g"]).select(
        *slices.columns, *((F.col(f"_{name}") + F.sum(value).over(own)).alias(name)
                           for name, value in values.items()))


def next_fit_shards(df: DataFrame, group_col: str, order_cols: list[str], size_col: str,
                    cap: int, out_col: str, scratch: str) -> DataFrame:
    """Add ``out_col``: the shard number of each row when each group is packed by next-fit.

    Per group, in ``order_cols`` order: a new shard starts when total + size > cap (so
    equality fits and an oversized first record leaves shard 0 empty); records are never
    split.  Exact for any cap.
    """
    packed, _ = next_fit_shards_from(df, group_col, order_cols, size_col, cap, out_col, scratch)
    return packed


def next_fit_shards_from(df: DataFrame, group_col: str, order_cols: list[str], size_col: str,
                         cap: int, out_col: str, scratch: str,
                         start: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Next-fit packing that continues from a given state per group.

    ``start`` has ``(g, total, shard)`` per group (``g`` the group value as a string):
    the byte total of the open shard and its number when earlier rows of the group were
    packed; groups without a row start at (0, 0).  Returns the packed rows and the end
    state ``(g, total, shard)`` of every group present in ``df``.

    If a shard starts at some record, running byte totals tell where the next one starts.
    These links are found for all records at once, and ``_follow`` picks those that a shard
    really starts at.
    """
    wide = _ranged(df.withColumn("_g", F.col(group_col).cast("string")), ["_g", *order_cols], f"{scratch}/ranged")
    narrow = wide.select(F.col("_g").alias("g"), PID, MID, F.col(size_col).cast("long").alias("size"))
    groups = narrow.groupBy("g").agg(F.count("*").alias("n"), F.sum("size").alias("all"))
    if start is None:
        groups = groups.select("*", F.lit(0).cast("long").alias("t0"), F.lit(0).cast("long").alias("s0"))
    else:
        start = start.select(F.col("g").alias("of"), F.col("total").cast("long").alias("t0"),
                             F.col("shard").cast("long").alias("s0"))
        groups = groups.join(start, F.col("g") == F.col("of"), "left").drop("of").fillna(0, ["t0", "s0"])
    groups = materialize(groups, f"{scratch}/groups")
    if groups.where(F.col("t0") + F.col("all") > cap).isEmpty():  # all records fit into the open shards
        shards = groups.select(F.col("g").alias("_g"), F.col("s0").cast("int").alias("_nf_shard"))
        packed = wide.join(shards, "_g").withColumn(out_col, F.col("_nf_shard")).drop(PID, MID, "_nf_shard", "_g")
        return packed, groups.select("g", (F.col("t0") + F.col("all")).cast("double").alias("total"), F.col("s0").alias("shard"))

    rows = materialize(_running_sums(narrow, {"upto": F.col("size"), "nth": F.lit(1)}), f"{scratch}/totals")
    links = _next_starts(rows, groups, cap, f"{scratch}/events")
    starts = _follow(materialize(links, f"{scratch}/links"), scratch)

    # the same slices again, now with the number of shards started so far
    marked = rows.join(starts.withColumn("starts", F.lit(1)), ["g", "nth"], "left").fillna(0, ["starts"])
    placed = _running_sums(marked.select("g", PID, MID, "size", "upto", "starts"), {"started": F.col("starts")})
    placed = materialize(placed.join(groups.select("g", "s0"), "g"), f"{scratch}/placed")
    last = placed.where("starts = 1").groupBy("g").agg(
        F.max("started").alias("started"), F.max(F.col("upto") - F.col("size")).alias("before"))
    ends = groups.join(last, "g", "left").select(
        "g", F.coalesce(F.col("all") - F.col("before"), F.col("t0") + F.col("all")).cast("double").alias("total"),
        (F.col("s0") + F.coalesce("started", F.lit(0))).alias("shard"))
    numbers = placed.select(PID, MID, (F.col("s0") + F.col("started")).cast("int").alias("_nf_shard"))
    packed = wide.join(numbers, [PID, MID]).withColumn(out_col, F.col("_nf_shard"))
    return packed.drop(PID, MID, "_nf_shard", "_g"), ends


def _next_starts(rows: DataFrame, groups: DataFrame, cap: int, path: str) -> DataFrame:
    """``g, nth, next``: where the next shard starts if one starts at the ``nth`` record of ``g``.

    ``nth`` counts from 1; 0 stands for the shard that is open at first.  A shard holds records
    while their running total stays within a limit, so the limits are sorted among the running
    totals: the records sorted before a limit fit.
    """
    over = groups.where(F.col("t0") + F.col("all") > cap).select("g", "n", "t0", "all")
    records = rows.join(over, "g")
    totals = records.select("g", F.col("upto").alias("value"), F.lit(0).alias("limit"), "nth", "n")
    limit = F.col("upto") - F.col("size") + F.lit(cap)
    limits = (records.where(limit < F.col("all")).select("g", limit.alias("value"), F.lit(1).alias("limit"), "nth", "n")
              .unionByName(over.select("g", (F.lit(cap) - F.col("t0")).alias("value"), F.lit(1).alias("limit"),
                                       F.lit(0).cast("long").alias("nth"), "n")))
    events = _ranged(totals.unionByName(limits), ["g", "value", "limit", "nth"], path)
    # a record above the cap has a shard of its own
    following = F.greatest(F.col("fitting") + 1, F.col("nth") + 1)
    return (_running_sums(events, {"fitting": 1 - F.col("limit")}).where("limit = 1")
            .select("g", "nth", following.alias("next"), "n").where("next <= n").drop("n"))


def _follow(links: DataFrame, scratch: str) -> DataFrame:
    """``g, nth`` of the records reached from 0 by following the links.

    Each turn makes links lead four times as far and finds four times as many records, so the
    turns grow with the logarithm of the number of shards.
    """
    def onward(places: DataFrame, jumps: DataFrame) -> DataFrame:
        return places.join(jumps, ["g", "nth"]).select("g", F.col("next").alias("nth"))

    def twice(jumps: DataFrame) -> DataFrame:
        second = jumps.select("g", F.col("nth").alias("next"), F.col("next").alias("beyond"))
        return jumps.join(second, ["g", "next"]).select("g", "nth", F.col("beyond").alias("next"))

    found = [links.where("nth = 0").select("g", F.col("next").alias("nth"))]
    jumps, turn = links.where("nth > 0"), 0
    while True:
        reached, double = reduce(DataFrame.unionByName, found), twice(jumps)
        near = onward(reached, jumps)
        more = materialize(near.unionByName(onward(reached.unionByName(near), double)), f"{scratch}/found{turn}")
        if more.isEmpty():
            return reached
        found.append(more)
        jumps, turn = materialize(twice(double), f"{scratch}/jumps{turn}"), turn + 1
