"""Hard negatives: rows of another label that are nearly as similar to an anchor as its own kind.

For each anchor the most similar rows of its label are its positives.  Each positive opens a
window of scores below its own, and the first rows of other labels in that window are the
negatives to train against.  Rows closer than the window may be mislabelled, so they stay out.

1. Anchors meet all rows in tiles of bounded size.  A tile passes on the best few positives.
2. Once an anchor's positives are known, a tile passes on the first few rows in each window.
3. What is left is keyed by anchor, descending score and id.  One shuffle sorts it by that key,
   and a single pass over each partition opens windows as positives come by and writes the
   negatives that fall into them.  It holds one anchor's windows at a time, never its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..session import ship_package
from .tables import Scratch

#: rows and anchors that one task compares
TILE_ROWS, TILE_ANCHORS = 8_192, 8_192
#: scores that a task holds at once
SCORES = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are known and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~bad


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _first_of_each_id(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row numbers in order of id; of rows that share one, the least by label and vector."""
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    return order


def _tile_function(choose: Callable) -> Callable[[pa.Table], pa.Table]:
    """Run ``choose`` on each anchor of a tile; it gets the scores of the rows and returns some of them.

    Rows come in order of id, so that the first of equal scores is the one with the smallest id.
    """
    def compare(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        labels = pc.rank(tile["label"], tiebreaker="dense").to_numpy()
        vectors = _matrix(tile["vector"])
        asks = tile["asks"].to_numpy()
        rows, anchors = np.flatnonzero(~asks), np.flatnonzero(asks)
        rows = rows[_first_of_each_id(ids[rows], labels[rows], vectors[rows])]
        anchors = anchors[_first_of_each_id(ids[anchors], labels[anchors], vectors[anchors])]
        levels = tile["levels"].to_pylist()
        out: list[tuple[np.ndarray, ...]] = []
        step = max(1, SCORES // max(1, len(rows)))
        for start in range(0, len(anchors), step):
            part = anchors[start:start + step]
            for anchor, scores in zip(part, vectors[part] @ vectors[rows].T + 0.0, strict=True):
                same = labels[rows] == labels[anchor]
                found = choose(scores, same & (ids[rows] != ids[anchor]), ~same, levels[anchor])
                out.append((np.full(len(found), ids[anchor]), scores[found], ids[rows[found]]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)
    return compare


_FOUND = pa.schema([("anchor_id", pa.int64()), ("score", pa.float64()), ("id", pa.int64())])


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest scores; earlier rows come first among equal ones."""
    found = np.flatnonzero(allowed)
    if len(found) > most:
        found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
    return found[np.argsort(-scores[found], kind="stable")][:most]


def _choose_positives(most: int) -> Callable:
    return lambda scores, same, other, levels: _best(scores, same, most)


def _choose_negatives(most: int, low: int, high: int) -> Callable:
    def choose(scores: np.ndarray, same: np.ndarray, other: np.ndarray, levels: list[float]) -> np.ndarray:
        percent = 100 * scores
        windows = [_best(scores, other & (percent >= low * level) & (percent <= high * level), most)
                   for level in set(levels)]
        return np.unique(np.concatenate(windows))
    return choose


def _tiles(rows: DataFrame, asking: DataFrame, n_rows: int, n_anchors: int):
    """Groups in which each anchor of ``asking`` meets each of ``rows`` once."""
    down, across = -(-n_rows // TILE_ROWS), -(-n_anchors // TILE_ANCHORS)

    def side(df: DataFrame, asks: bool, own: str, own_parts: int, all_: str, all_parts: int) -> DataFrame:
        return df.select("id", "label", "vector", F.lit(asks).alias("asks"), "levels",
                         F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(all_parts - 1))).alias(all_)).select(
                             "id", "label", "vector", "asks", "levels", "down", "across")

    plain = rows.withColumn("levels", F.lit(None).cast("array<double>"))
    return (side(plain, False, "down", down, "across", across)
            .unionByName(side(asking, True, "across", across, "down", down)).groupBy("down", "across"))


def _open_windows(most: int, low: int, high: int):
    """The pass over sorted records: ``is_negative`` tells positives from negatives."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    if window[2] < most and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    return scan


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    Needs ``vec_id`` (a whole number), ``label`` and ``embedding`` (an array of numbers); other
    columns are ignored.  ``is_anchor`` says which rows are anchors.  A score is an inner product;
    higher ones come first, then smaller ids.  An anchor's positives are its ``positives`` best
    other rows of the same label.  Negatives have another label and a score between ``low`` and
    ``high`` per cent of the positive's, so a positive below zero has none.

    Rows without id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors count as ending in zeros.  Of rows that share an id, the least by label and
    vector takes part.  Anchors without positives or negatives give no rows, nor does an empty
    table.  Scores of whole numbers are exact below 2**53.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    ship_package(rows.sparkSession)
    scratch = Scratch(rows.sparkSession, "hard-negatives")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    rows = scratch.keep(rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
                                    F.col("embedding").alias("vector"), is_anchor.alias("is_anchor")), "rows")
    anchors = rows.where("is_anchor").drop("is_anchor")
    n_rows, n_anchors = max(1, rows.count()), max(1, anchors.count())
    schema = "anchor_id long, score double, id long"

    best = W.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    asking = anchors.withColumn("levels", F.lit(None).cast("array<double>"))
    near = (_tiles(rows, asking, n_rows, n_anchors).applyInArrow(_tile_function(_choose_positives(positives)), schema)
            .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= positives))
    near = scratch.keep(near.select("anchor_id", "score", F.lit(False).alias("negative"), "id"), "positives")

    levels = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("levels"))
    far = (_tiles(rows, anchors.join(levels, "id"), n_rows, n_anchors)
           .applyInArrow(_tile_function(_choose_negatives(negatives, low, high)), schema)
           .select("anchor_id", "score", F.lit(True).alias("negative"), "id"))
    # positives come before negatives of the same score, so that their window is open by then
    records = near.unionByName(far).repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "negative", "id")
    return records.mapInArrow(_open_windows(negatives, low, high),
                              "anchor_id long, positive_id long, rank int, negative_id long, "
                              "positive_score double, negative_score double")
