"""Periodic runs against a search of every stretch.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scicorpus.llm.periodic_runs import collapse_periodic_runs, find_runs, run_report


def runs_by_brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [2, 3, 8])
def test_runs_equal_brute_force(letters):
    r = random.Random(letters)
    for _ in range(400):
        words = []
        while len(words) < r.randint(0, 200):
            part = [r.randrange(letters) for _ in range(r.randint(1, 12))]
            words += (part * r.randint(1, 9))[:r.randint(1, 60)]
        got = find_runs(np.array([*words, -1], np.int64), len(words))
        assert [tuple(run) for run in got.tolist()] == runs_by_brute_force(words)


def test_long_periods_and_odd_texts(spark):
    r = random.Random(1)
    phrase = [f"w{r.randrange(500)}" for _ in range(700)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a a a a a"), (6, "a a  a\na a a"),
            (7, "x " + "b c " * 3 + "b c"), (8, " ".join(["start"] + phrase * 5 + ["end"])), (8, "a a  a\na a a"),
            (None, "\xa0 \xa0 \xa0 \xa0 \xa0 \xa0 é"), (9, "no " * 100_000)]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id long, text string, start int, runs string")
    got = sorted(((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed)
                  for r in collapse_periodic_runs(docs).collect()), key=str)
    want = [(0, [(0, 6, 1)], "\xa0 é"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a"), (5, [], "a a a a a"),
            (6, [(0, 6, 1)], "a"), (7, [(1, 8, 2)], "x b c"), (8, [(1, 3500, 700)], " ".join(["start", *phrase, "end"])),
            (8, [(0, 6, 1)], "a"), (9, [(0, 100_000, 1)], "no")]
    assert got == sorted(want, key=str)
    assert run_report(docs.where("false")).count() == 0


def test_report_takes_the_most_repeated_run(spark):
    text = "a b a b a b a b a z " + "c " * 7 + "y " + "d " * 7
    row = run_report(spark.createDataFrame([(1, text), (2, "none here")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 10, 7, 1, 7000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
