"""Connected components of a large graph, by contraction."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, finish: int = 0) -> DataFrame:
    """``node, root``: one row per node of ``edges`` (columns ``a, b``); a root names a component.

    In each turn every node joins the neighbour, or itself, that comes first in an order drawn
    anew for the turn, and edges within a joined node disappear.  Paths and stars of any size
    shrink by a constant factor a turn.  Neighbours are compared before the shuffle, so a node
    with very many links arrives as one row per task.

    Once no more than ``finish`` edges are left (each counted both ways), one task settles them,
    which saves the last turns.  Nodes are whole numbers then.
    """
    edges = scratch.keep(_both_ways(edges).distinct(), "edges0")
    names = edges.select(F.col("a").alias("node")).distinct()
    names = scratch.keep(names.withColumn("root", F.col("node")), "names0")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        if finish and edges.count() <= finish:
            ends = scratch.keep(edges.groupBy().applyInArrow(_components_of, "root long, new long"), "ends")
            return scratch.keep(names.join(ends, "root", "left").select("node", F.coalesce("new", "root").alias("root")), "names")
        # the order is a bijection of the nodes: equal ranks can't join different nodes
        rank = F.struct(F.xxhash64("b", F.lit(turn)), "b")
        joined = (edges.groupBy("a").agg(F.min(rank).alias("first"))
                  .select(F.col("a").alias("old"), F.least(
                      F.struct(F.col("first.col1").alias("rank"), F.col("first.b").alias("node")),
                      F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("node"))).node.alias("new")))
        joined = scratch.keep(joined, f"joined{turn}")
        left = joined.select(F.col("old").alias("a"), F.col("new").alias("to_a"))
        right = joined.select(F.col("old").alias("b"), F.col("new").alias("to_b"))
        edges = scratch.keep(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), f"edges{turn}")
        names = scratch.keep(
            names.join(joined.withColumnRenamed("old", "root"), "root", "left")
            .select("node", F.coalesce("new", "root").alias("root")), f"names{turn}")
        for old in (f"edges{turn - 1}", f"names{turn - 1}", f"joined{turn}"):
            scratch.drop(old)
    return names


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b"))


def _components_of(edges: pa.Table) -> pa.Table:
    """The components of a small graph."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist(), strict=True):
        parent[top(a)] = top(b)
    return pa.table({"root": pa.array(parent, pa.int64()), "new": pa.array(map(top, parent), pa.int64())})
