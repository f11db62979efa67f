"""Hard negatives against a ranking of all rows.  All vectors are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scicorpus.llm import hard_negatives
from scicorpus.llm.hard_negatives import mine_hard_negatives


def by_brute_force(rows, every):
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [(n, -s) for s, n, other in ranked if other != label and -50 * score <= -100 * s <= -95 * score]
            found += [(anchor, positive, rank, n, -score, s) for rank, (n, s) in enumerate(window[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [8_192, 37])
def test_negatives_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 5)
    r = random.Random(3)
    rows = [(i, r.randrange(4), [r.randint(-3, 6) for _ in range(5)]) for i in range(300)]
    rows += [(i, i % 4, [1, 2, 3, 0, 0]) for i in range(300, 360)]  # many ties
    rows += [(i, i % 4, [0] * 5) for i in range(360, 380)]  # scores of zero
    odd = [(1000, None, [1] * 5), (1010, 1, None), (1020, 1, [1, None, 1, 1, 1]), (None, 1, [9] * 5), rows[0], rows[10]]
    df = spark.createDataFrame([(*row, "clash", 1) for row in rows + odd],
                               "vec_id long, label int, embedding array<int>, id string, levels int")
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows, 10)


def test_odd_vectors_and_empty_table(spark):
    rows = [(0, "a", [4.0, 0.0]), (1, "a", [4.0]), (2, "b", [3.0, 1.0]), (3, "b", [float("nan"), 1.0]),
            (4, "b", [float("inf"), 1.0]), (5, "b", [])]
    df = spark.createDataFrame(rows, "vec_id int, label string, embedding array<float>")
    assert [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 16.0, 12.0)]
    assert mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(df, F.lit(False)).count() == 0
