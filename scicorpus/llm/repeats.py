"""Removal of long passages that occur more than once, anywhere in the corpus.

A byte goes when it lies in a string of 400 bytes that also starts somewhere else.  Sorting
all suffixes of the corpus would show them all; this finds the same ones in parts that are
small enough for a task.

1. Every window of 400 bytes picks an anchor: the 64-byte string in it with the smallest hash.
   Equal windows pick equal anchors, so only the surroundings of equal anchors need comparing.
2. Surroundings that are equal as a whole are counted, not compared; counts are combined
   before the shuffle.  What remains are the places where a repeated passage begins or ends.
3. There the surroundings are lined up at their anchors and sorted column by column, from the
   last to the first.  Each round puts one more symbol in front of every string and updates
   their order (which gives one column of the Burrows-Wheeler transform of the collection) and
   the prefixes that neighbours have in common.  A start whose neighbour shares 400 bytes is a
   repeat.  As equal windows always start in the same column, columns are sorted one by one
   and suffixes of different columns need no common order.
4. An anchor that very many different surroundings share is divided first: into shorter ranges
   of starts, each known by the bytes that all its windows have in common, until groups are
   small or a range is a single window, which counting alone settles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import Scratch, arrow_schema, documents, map_batches, utf8

REPEAT_BYTES = 400
ANCHOR_BYTES = 64
#: surroundings of one anchor that are sorted together; more are divided first
MAX_GROUP = 250
#: parts that a range of starts is divided into
PARTS = 8
#: strings sorted together by one task, about
TASK_STRINGS = 20_000
#: bytes hashed at a time, so that the arrays stay in the processor's cache
BLOCK_BYTES = 1 << 17

_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


def window_anchors(texts: list[bytes], window: int = REPEAT_BYTES, size: int = ANCHOR_BYTES):
    """For each text, its windows by anchor: first and last start, the anchor's place, its hash.

    Each start belongs to one anchor only, so no window is ever compared with itself.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    found, begin = [], 0
    if len(data) < window:
        return [(np.empty(0, np.int64),) * 4] * len(texts)
    hashes, width, factor = _BYTE_VALUES[data], 1, 0x9E3779B97F4A7C15
    while width < size:  # from strings of one byte to strings twice as long, and so on
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # the smallest hash wins, and of equal ones the first
    ranked = (hashes & ~np.uint64(0xFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, window - size + 1
    while 2 * width <= span:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    if width < span:
        ranked = np.minimum(ranked[:width - span], ranked[span - width:])
    chosen = (ranked & np.uint64(0xFFFFFFF)).astype(np.int64)
    for text in texts:
        own = chosen[begin:max(begin, begin + len(text) - window + 1)]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        last = np.append(first[1:], len(own))[:len(first)] - 1
        found.append((first, last, own[first] - begin, hashes[own[first]].view(np.int64)))
        begin += len(text)
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _halves(data: bytes, seed: int) -> tuple[int, int]:
    from xxhash import xxh3_128_intdigest

    value = xxh3_128_intdigest(data, seed)
    return _signed(value >> 64), _signed(value & 0xFFFFFFFFFFFFFFFF)


def scan_texts(docs: DataFrame, window: int = REPEAT_BYTES, size: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: its digests, its length, and the anchors with their surroundings' hash."""
    def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
        block, held = [], 0
        for text in texts:
            block.append(text)
            held += len(text)
            if held >= BLOCK_BYTES:
                yield block
                block, held = [], 0
        yield block

    def scan(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": batch["doc_id"], "text_md5": [], "sha": [], "n_bytes": [],
                                "first": [], "last": [], "common": [], "anchor": [], "around1": [], "around2": []}
        for block in blocks(batch["text"]):
            for text, (first, last, at, hashes) in zip(block, window_anchors(block, window, size), strict=True):
                around = [_halves(text[a:b + window], q - a)
                          for a, b, q in zip(first.tolist(), last.tolist(), at.tolist(), strict=True)]
                out["text_md5"].append(hashlib.md5(text).digest())
                out["sha"].append(hashlib.sha256(text).hexdigest())
                out["n_bytes"].append(len(text))
                out["first"].append(first)
                out["last"].append(last)
                out["common"].append(at - first)
                out["anchor"].append(hashes)
                out["around1"].append([a for a, _ in around])
                out["around2"].append([b for _, b in around])
        return out

    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    return map_batches(docs.select("doc_id", utf8().alias("text")), scan,
                       f"doc_id {id_type}, text_md5 binary, sha string, n_bytes long, first array<int>, "
                       "last array<int>, common array<int>, anchor array<long>, around1 array<long>, around2 array<long>")


def repeated_starts(strings: list[bytes], common: list[int], starts: list[int],
                    window: int = REPEAT_BYTES) -> np.ndarray:
    """Which windows of each string also occur in another one, at the same distance to its anchor.

    ``common`` is the place of the anchor in each string and ``starts`` the number of windows
    that count.  Returns a table of strings by starts.
    """
    left = max(common)
    width = left + max(len(s) - c for s, c in zip(strings, common, strict=True))
    columns = np.full((len(strings), width), 0xFF, np.uint8)  # a byte that UTF-8 doesn't use
    for row, string, c in zip(columns, strings, common, strict=True):
        row[left - c:left - c + len(string)] = np.frombuffer(string, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    n = len(strings)
    order, shared = np.arange(n), np.zeros(n + 1, np.int16)
    repeats = np.zeros((width, n), bool)
    for c in range(width - 1, -1, -1):
        symbols = columns[c][order]
        place = np.argsort(symbols, kind="stable")
        symbols, order = symbols[place], order[place]
        # two strings share one more than the least shared by all that stood between them
        between = np.minimum.reduceat(shared, place + 1)[:-1]
        shared[1:n] = np.where(symbols[1:] == symbols[:-1], between + 1, 0)
        repeats[c, order] = np.maximum(shared[:-1], shared[1:]) >= window
    return np.stack([np.pad(repeats[left - c:left - c + s, i], (0, max(starts) - s))
                     for i, (c, s) in enumerate(zip(common, starts, strict=True))])


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True))


MARKS = "row long, first int, last int"
#: a range of starts in a text: its common bytes begin ``common`` bytes after ``first``
RANGES = MARKS + ", common int, anchor long, around1 long, around2 long"
STRINGS = "row long, first int, last int, common int, anchor long, n_group long, string binary"


def _settle(ranges: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """What counting tells about ranges of starts, and what it leaves open.

    Returns marks of the ranges whose whole surroundings occur more than once; and one range for
    each of the different surroundings of an anchor, with their number as ``n_group``.
    """
    alike = ["anchor", "around1", "around2"]
    rest = [c for c in ranges.columns if c not in alike]
    kinds = scratch.keep(ranges.groupBy(*alike).agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in rest)), f"{name}-kinds")
    twice = kinds.where("n > 1").select(*alike)
    marks = ranges.join(twice, alike).select("row", "first", "last")
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("n_group")).where("n_group > 1")
    return marks, kinds.join(groups, "anchor").drop("n", "around1", "around2")


def _with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``doc_id`` and ``text_md5``) and their texts; ids may be null."""
    texts = docs.select(F.col("doc_id").alias("_id"), F.unhex(F.md5(utf8())).alias("_md5"), utf8().alias("text"))
    return texts.join(rows, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_md5") == F.col("text_md5")))


def _cut_strings(docs: DataFrame, texts: DataFrame, open_ranges: DataFrame, window: int) -> DataFrame:
    """The bytes around the anchors in question, read from the texts."""
    wanted = (open_ranges.groupBy("row").agg(*(F.collect_list(c).alias(c) for c in ("first", "last", "common", "anchor", "n_group")))
              .join(texts.select("row", "doc_id", "text_md5"), "row"))
    joined = _with_texts(docs, wanted)

    def cut(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in ("row", *names, "string")}
        for row, text, *lists in zip(batch["row"], batch["text"], *(batch[n] for n in names), strict=True):
            out["row"] += [row] * len(lists[0])
            for name, values in zip(names, lists, strict=True):
                out[name] += values
            out["string"] += [text[first:last + window] for first, last in zip(lists[0], lists[1], strict=True)]
        return out

    names = ("first", "last", "common", "anchor", "n_group")
    return map_batches(joined.select("row", "text", *names), cut, STRINGS)


def _sort_strings(strings: DataFrame, n_strings: int, window: int) -> DataFrame:
    """Marks of the repeated windows among strings that share an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {name: [] for name in names}
        for batch in batches:
            for i, name in enumerate(names):
                rows[name] += batch.column(i).to_pylist()
        if not rows["row"]:
            return
        starts = [last - first + 1 for first, last in zip(rows["first"], rows["last"], strict=True)]
        flags = repeated_starts(rows["string"], rows["common"], starts, window)
        marks = [(row, first + a, first + b) for row, first, own in zip(rows["row"], rows["first"], flags, strict=True)
                 for a, b in _runs(own)]
        yield pa.RecordBatch.from_pydict(
            {name: [mark[i] for mark in marks] for i, name in enumerate(("row", "first", "last"))}, schema=schema)

    names, schema = ["row", "first", "last", "common", "string"], arrow_schema(MARKS)
    tasks = max(-(-n_strings // TASK_STRINGS), strings.sparkSession.sparkContext.defaultParallelism)
    return strings.repartition(tasks, "anchor").select(*names).mapInArrow(run, MARKS)


def _divide(strings: DataFrame, width: int, window: int) -> DataFrame:
    """Ranges of at most ``width`` starts, each anchored at the bytes that all its windows share.

    Ranges are counted from the old anchor, so equal windows fall into equal ranges.
    """
    def divide(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in names}
        for row, first, last, common, anchor, string in zip(*(batch[c] for c in columns), strict=True):
            for part in range(-common // width, (last - first - common) // width + 1):
                begin, end = common + part * width, common + (part + 1) * width - 1  # places in the string
                a, b = max(begin, 0), min(end, last - first)
                shared = string[end:begin + window]
                around = string[a:b + window]
                values = (row, first + a, first + b, end - a, _halves(shared, anchor & 0xFFFFFFFF ^ part & 0xFFFF)[0],
                          *_halves(around, end - a), around)
                for name, value in zip(names, values, strict=True):
                    out[name].append(value)
        return out

    columns = ["row", "first", "last", "common", "anchor", "string"]
    names = [field.split()[0] for field in RANGES.split(", ")] + ["string"]
    return map_batches(strings.select(*columns), divide, RANGES + ", string binary")


def repeated_ranges(docs: DataFrame, texts: DataFrame, scratch: Scratch, window: int = REPEAT_BYTES,
                    size: int = ANCHOR_BYTES, max_group: int = MAX_GROUP) -> DataFrame:
    """``row, first, last``: ranges of places in texts where a repeated window starts."""
    span = window - size + 1
    ranges = texts.where("is_first").select("row", F.explode(F.arrays_zip(
        "first", "last", "common", "anchor", "around1", "around2")).alias("x")).select("row", "x.*")
    marks, open_ranges = _settle(scratch.keep(ranges, "ranges"), scratch, "ranges")
    strings = scratch.keep(_cut_strings(docs, texts, open_ranges, window), "strings")
    found, level = [marks], 0
    while True:
        small = F.col("n_group") <= max_group
        n_small, n_large = strings.agg(F.count_if(small), F.count_if(~small)).first()
        if n_small:
            found.append(scratch.keep(_sort_strings(strings.where(small), n_small, window), f"sorted{level}"))
        if not n_large:
            break
        span, level = -(-span // PARTS), level + 1
        divided = scratch.keep(_divide(strings.where(~small), span, window), f"divided{level}")
        marks, open_ranges = _settle(divided, scratch, f"divided{level}")
        found.append(marks)
        strings = scratch.keep(open_ranges, f"strings{level}")
    everything = found[0]
    for part in found[1:]:
        everything = everything.unionByName(part)
    return everything


def covered(starts: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that windows starting in the given ranges cover, as (begin, end)."""
    runs: list[list[int]] = []
    for first, last in sorted(starts):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + window)
        else:
            runs.append([first, last + window])
    return [(begin, end) for begin, end in runs]


def remove_repeats(docs: DataFrame, window: int = REPEAT_BYTES, size: int = ANCHOR_BYTES,
                   max_group: int = MAX_GROUP, with_text: bool = False) -> DataFrame:
    """What remains of each text without the passages of ``window`` bytes that occur elsewhere too.

    Texts are UTF-8 bytes; a null text is empty.  Passages may overlap and may repeat within one
    text, and all their occurrences go.  A text shorter than ``window`` stays whole; one that
    occurs twice, repeated rows included, goes entirely if it is as long.  Needs ``doc_id`` and
    ``text``; other columns are ignored.  An empty table gives no rows.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, with ``with_text``, the
    remaining bytes as ``kept``, which is null where nothing was removed.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    scanned = scratch.keep(scan_texts(docs, window, size).withColumn("row", F.monotonically_increasing_id()), "scanned")
    copies = scratch.keep(scanned.groupBy("text_md5").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n_copies")), "copies")
    texts = scratch.keep(scanned.join(copies, "text_md5").withColumn("is_first", F.col("row") == F.col("first_row"))
                         .withColumn("whole", (F.col("n_copies") > 1) & (F.col("n_bytes") >= window)).drop("first_row", "n_copies"), "texts")
    marks = repeated_ranges(docs, texts, scratch, window, size, max_group)
    partly = (marks.groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
              .join(texts.where("not whole").select("row", "doc_id", "text_md5"), "row"))
    joined = _with_texts(docs, partly)

    def cut(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"row": batch["row"], "n_removed": [], "n_spans": [], "kept_sha": [], "kept": []}
        for text, firsts, lasts in zip(batch["text"], batch["firsts"], batch["lasts"], strict=True):
            runs = covered(list(zip(firsts, lasts, strict=True)), window)
            ends = [0, *(end for _, end in runs)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(begin for begin, _ in runs), len(text)], strict=True))
            out["n_removed"].append(len(text) - len(kept))
            out["n_spans"].append(len(runs))
            out["kept_sha"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept if with_text else None)
        return out

    cuts = map_batches(joined.select("row", "text", "firsts", "lasts"), cut,
                       "row long, n_removed long, n_spans long, kept_sha string, kept binary")
    if not with_text:
        cuts = cuts.drop("kept")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    whole = F.col("whole")
    result = texts.select("row", "doc_id", "n_bytes", "sha", "whole").join(cuts, "row", "left")
    return result.select(
        "doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, nothing).otherwise(F.coalesce("kept_sha", "sha")).alias("kept_sha256"),
        *([F.when(whole, F.lit(b"")).otherwise(F.col("kept")).alias("kept")] if with_text else []))


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without passages of 400 bytes that occur more than once."""
    return remove_repeats(documents(spark, tables_dir))
