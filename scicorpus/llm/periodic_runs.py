"""Periodic stretches of text: the same few words again and again, four times or more.

Loops of generators, broken templates and copied menus leave such runs.  A run is a maximal
stretch of consecutive words with a smallest period q (words q apart are equal).  They are
found by string synchronising sets, one scale at a time (1, 2, 4, ... words):

1. Every position gets a name, the hash of the next ``scale`` words.  Where the least name of
   ``scale + 1`` neighbours stands first or last among them, the position is selected.  Equal
   surroundings select equal positions, and every ``scale`` words at least one.
2. Selected positions followed by the same ``2 * scale`` words propose their distance as a
   period.  In a run whose period lies between ``scale`` and ``2 * scale``, some always do.
3. Each proposal is extended word by word in both directions, which also confirms it.

Inside stretches of much smaller periods names repeat so often that nearly all positions would
be selected.  Runs of earlier scales tell where those stretches are, so they are left out.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import joined_names
from .tables import map_batches, utf8

#: times that a period must repeat, and words that a run has at least
REPEATS, MIN_WORDS = 4, 6
_NONE = np.uint64(2**64 - 1)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from two running minima over blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, _NONE)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(back[:last], ahead[width - 1:width - 1 + last])


def _equal_words(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal those a period later."""
    found, size = 0, 32
    while True:
        if step > 0:
            later = words[at + found + period:at + found + period + size]
            differ = words[at + found:at + found + len(later)] != later
        else:
            first = max(0, at - found - size + 1)
            differ = (words[first:at - found + 1] != words[first + period:at - found + 1 + period])[::-1]
        if differ.any():
            return found + int(differ.argmax())
        found += len(differ)
        if len(differ) < size:
            return found
        size *= 2


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of all runs that repeat their period ``REPEATS`` times or more.

    ``words`` are numbers, equal for equal words.  Several texts may follow each other if a
    number used nowhere else stands between them; ``longest`` is the length of the longest.
    """
    runs: list[tuple[int, int, int]] = []
    names = joined_names(words.astype(np.uint64), np.zeros(len(words), np.uint64))
    scale = 1
    while REPEATS * scale <= longest and len(names) > 2 * scale:
        chosen = names
        if runs:
            start, length, period = np.array(runs).T
            small = (REPEATS * period <= scale) & (length >= scale)
            edges = np.zeros(len(names) + 1, np.int64)
            np.add.at(edges, start[small], 1)
            np.add.at(edges, (start + length - scale + 1)[small], -1)
            chosen = np.where(np.cumsum(edges[:-1]) > 0, _NONE, names)
        least = _window_minimum(chosen, scale + 1)
        selected = np.flatnonzero((least != _NONE) & ((least == chosen[:len(least)]) | (least == chosen[scale:])))
        names = joined_names(names[:-scale], names[scale:])  # now of twice as many words
        selected = selected[selected < len(names)]
        context = names[selected]
        order = np.argsort(context, kind="stable")
        context, selected = context[order], selected[order]
        gap = selected[1:] - selected[:-1]
        hits = np.flatnonzero((context[1:] == context[:-1]) & (gap >= scale) & (gap < 2 * scale))
        known: dict[int, int] = {}  # period: end of its latest run
        for at, period in sorted(zip(selected[hits].tolist(), gap[hits].tolist(), strict=True)):
            if at + period < known.get(period, 0):
                continue
            end = at + _equal_words(words, at, period, 1) + period
            start = at + 1 - _equal_words(words, at, period, -1)
            known[period] = end
            if end - start >= REPEATS * period:
                runs.append((start, end - start, period))
        scale *= 2
    return np.array([run for run in sorted(runs) if run[1] >= MIN_WORDS], np.int64).reshape(-1, 3)


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text.  Texts of like length are searched together."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    alike = defaultdict(list)
    for i, text in enumerate(texts):
        if len(text) >= MIN_WORDS:
            alike[len(text).bit_length()].append(i)
    for group in alike.values():
        numbers = defaultdict(count().__next__)
        lengths = np.array([len(texts[i]) for i in group])
        starts = np.cumsum(lengths + 1) - lengths - 1
        words = np.empty(lengths.sum() + len(group), np.int64)
        for i, start, length in zip(group, starts.tolist(), lengths.tolist(), strict=True):
            words[start:start + length] = np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, length)
        words[starts + lengths] = -1 - np.arange(len(group))
        runs = find_runs(words, int(lengths.max()))
        text = np.searchsorted(starts, runs[:, 0], side="right") - 1
        runs[:, 0] -= starts[text]
        for at in np.unique(text).tolist():
            found[group[at]] = runs[text == at]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, each run cut down to its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(edges[:-1]) == 0)
    return b" ".join(words)


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of each row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run, by
    start and period.  ``collapsed`` are the words of the text joined by single spaces, without
    those that only repeat an earlier part of their run.  Words are divided by the white space
    ``[\\x20\\x09-\\x0D]``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null text, like one without
    words, has no runs and collapses to an empty text.  Long texts are searched whole, in time
    in proportion to length times its logarithm.  Repeated rows are each returned, and an empty
    table gives no rows.
    """
    def search(batch: dict[str, list]) -> dict[str, list]:
        texts = [text.split() for text in batch["text"]]  # on bytes, splits at ASCII white space
        runs = _runs_of_texts(texts)
        return {"doc_id": batch["doc_id"],
                "start": [r[:, 0].tolist() for r in runs], "length": [r[:, 1].tolist() for r in runs],
                "period": [r[:, 2].tolist() for r in runs],
                "collapsed": [_collapsed(t, r) for t, r in zip(texts, runs, strict=True)]}

    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    found = map_batches(docs.select("doc_id", utf8().alias("text")), search,
                        f"doc_id {id_type}, start array<long>, length array<long>, period array<long>, collapsed binary")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"),
                        F.col("collapsed").cast("string").alias("collapsed"))


def _most_repeated(runs: Column) -> Column:
    """The run with the greatest length to period; the first of several."""
    return F.aggregate(F.slice(runs, 2, F.size(runs)), F.try_element_at(runs, F.lit(1)),
                       lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run)
                       .otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests to compare results by.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``; the four columns of the run are null where there is none.
    """
    found = collapse_periodic_runs(docs)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.when(F.size("runs") > 0, _most_repeated(F.col("runs")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
