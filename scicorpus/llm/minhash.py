"""Near-duplicates by the share of word shingles they have in common, found by min-max hashing.

1. Each document becomes its set of word shingles.  Documents with equal sets are one class.
2. Under each of several permutations the least and the greatest shingle of a set are kept: two
   signature values for one hash evaluation.  Each matches that of another set with the
   probability of their similarity.  Values are banded in fours, by different permutations.
3. Classes that share a band meet in a bucket.  One of them, the hub, is compared with the
   others on full sets; matches are links, and links form components.  In the next turn the
   class with the most links becomes the hub, which joins groups of copies of one original.
4. Buckets that still hold several components are compared in full, in tiles of bounded size.
   A pair is looked at in the first bucket it shares, and only links that join components
   are written.

Only pairs with two bands in common are compared on full sets, which spares most chance meetings.
So many bands are taken that a pair at the threshold is missed once in ten million times.  Sets take more room than texts, so they are made again for the classes that share a band only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .components import connected_components
from .hashing import joined_names
from .tables import Scratch, documents, map_batches, utf8

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: signature values of a band, bands that a pair must share, and the chance to miss one at the threshold
BAND, SHARED, MISSED = 4, 2, 1e-7
#: pairs with hubs that a task compares, and classes and shingles of a tile
HUB_PAIRS, TILE_CLASSES, TILE_SHINGLES = 2_000, 256, 1 << 22
#: links (counted both ways) whose components one task can settle
FINISH_LINKS = 1 << 18
#: different shingles that a tile counts at once
COLUMNS = 1 << 14


class _WordNames(dict):
    """64-bit hashes of words, remembered while they are few."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 1_000_000:
            self.clear()
        name = self[word] = xxh64_intdigest(word)
        return name


_WORDS = _WordNames()


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different word shingles of a text, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    found = text.lower().split()  # on bytes, both concern ASCII characters only
    names = np.fromiter(map(_WORDS.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    shingles = names[:len(found) - width + 1]
    for i in range(1, width):
        shingles = joined_names(shingles, names[i:i + len(shingles)])
    return np.unique(shingles) if found else names


def n_bands(percent: int) -> int:
    """An even number of bands: half of least values, half of greatest."""
    meets, bands = (percent / 100) ** BAND, SHARED
    while sum(math.comb(bands, k) * meets**k * (1 - meets) ** (bands - k) for k in range(SHARED)) > MISSED:
        bands += 2
    return bands


def band_values(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row of ``bands`` 64-bit values for each set; none may be empty."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = np.random.default_rng(7).integers(1, 2**63, (bands // 2 * BAND, 2), np.uint64)
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands // 2):
        for way, name in ((0, 2 * band), (1, 2 * band + 1)):
            out[:, name] = name
        for factor, shift in factors[band * BAND:(band + 1) * BAND]:
            order = (shingles ^ shift) * (factor | np.uint64(1))
            out[:, 2 * band] = joined_names(out[:, 2 * band], np.minimum.reduceat(order, starts))
            out[:, 2 * band + 1] = joined_names(out[:, 2 * band + 1], np.maximum.reduceat(order, starts))
    return out


def signed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, key, n, digest, bands`` of each row of ``docs``: ``n`` and ``digest`` are those of its set."""
    bands = n_bands(percent)

    def sign(batch: dict[str, list]) -> dict[str, list]:
        from xxhash import xxh128_digest

        sets = [shingle_set(text, words) for text in batch["text"]]
        filled = [i for i, s in enumerate(sets) if len(s)]
        values: list = [None] * len(sets)
        if filled:
            for i, row in zip(filled, band_values([sets[i] for i in filled], bands).view(np.int64).tolist(), strict=True):
                values[i] = row
        return {"doc_id": batch["doc_id"], "key": batch["key"], "n": [len(s) for s in sets],
                "digest": [xxh128_digest(s) for s in sets], "bands": values}

    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    return map_batches(_keyed_texts(docs), sign, f"doc_id {id_type}, key binary, n long, digest binary, bands array<long>")


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.unhex(F.md5(utf8())).alias("key"), utf8().alias("text"))


def sets_of(nodes: DataFrame, docs: DataFrame, words: int, scratch: Scratch) -> DataFrame:
    """``node, shingles`` of ``nodes``, which has the id and key of one document of each class."""
    texts = _keyed_texts(docs).join(nodes.withColumnRenamed("doc_id", "of"), "key")
    texts = texts.where(F.col("doc_id").eqNullSafe(F.col("of"))).select("node", "text")
    sets = scratch.keep(map_batches(texts, lambda batch: {
        "node": batch["node"], "shingles": [shingle_set(text, words).tobytes() for text in batch["text"]]},
        "node long, shingles binary"), "sets")
    # only rows that are repeated as a whole are found twice
    return sets if sets.count() == nodes.count() else scratch.keep(sets.dropDuplicates(["node"]), "sets-once")


def _similar(shared, left, right, percent: int):
    return 100 * shared >= percent * (left + right - shared)


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_to_hubs(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        hubs, nodes = table["hub"].to_pylist(), table["node"].to_pylist()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        centre = {hub: s for hub, node, s in zip(hubs, nodes, sets, strict=True) if hub == node}
        links = [(hub, node) for hub, node, s in zip(hubs, nodes, sets, strict=True) if hub != node and _similar(
            len(np.intersect1d(s, centre[hub], assume_unique=True)), len(s), len(centre[hub]), percent)]
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], schema=_LINKS)
    return compare


def _compare_with_hubs(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch, turn: int) -> DataFrame:
    """Those of ``hub, node`` that are similar.  A hub with many pairs is sent to several tasks."""
    groups = max(1, -(-pairs.count() // HUB_PAIRS))
    many = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_PAIRS).alias("parts"))
    many = scratch.keep(many, f"parts{turn}").withColumnRenamed("hub", "of")
    dealt = (pairs.join(many, F.col("hub") == F.col("of"))
             .select("hub", "node", F.pmod(F.xxhash64("hub", F.pmod(F.xxhash64("node"), "parts")), F.lit(groups)).alias("part")))
    asked = dealt.unionByName(dealt.select("hub", F.col("hub").alias("node"), "part").distinct())
    return (asked.join(sets, "node").groupBy("part")
            .applyInArrow(_links_to_hubs(percent), "a long, b long"))


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.flatnonzero(np.bincount(at, minlength=len(values)) > 1)
    number = np.full(len(values), -1)
    number[common] = np.arange(len(common))
    column, row = number[at], np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, len(common), COLUMNS):
        lo, hi = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), min(COLUMNS, len(common) - start)), np.float32)
        holds[row[lo:hi], column[lo:hi] - start] = 1
        shared += holds @ holds.T
    return shared


def _joining(pairs: Iterator[tuple[int, int]], roots: dict[int, int]) -> list[tuple[int, int]]:
    """The pairs that join two components; ``roots`` has the component of each node."""
    parent: dict[int, int] = {}

    def top(root: int) -> int:
        while root in parent:
            root = parent[root]
        return root

    joined = []
    for a, b in pairs:
        left, right = top(roots[a]), top(roots[b])
        if left != right:
            parent[left] = right
            joined.append((a, b))
    return joined


_TILE = ["key", "lo", "hi", "tile", "node", "root", "n", "bands"]


def _pairs_to_compare(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of a tile that may be links and are not compared elsewhere."""
    key, lo, hi = (table[c][0].as_py() for c in ("key", "lo", "hi"))
    root, tile, n = (table[c].to_numpy() for c in ("root", "tile", "n"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)
    left, right = np.flatnonzero(tile == lo), np.flatnonzero(tile == hi)
    same = bands[left][:, None, :] == bands[right][None, :, :]
    first = bands[left][np.arange(len(left))[:, None], same.argmax(axis=2)]
    asked = (first == key) & (same.sum(axis=2) >= SHARED) & (root[left][:, None] != root[right])
    asked &= 100 * np.minimum(n[left][:, None], n[right]) >= percent * np.maximum(n[left][:, None], n[right])
    i, j = np.nonzero(asked)
    return left[i], right[j]


def _rows_to_compare(percent: int):
    return lambda table: table.select(_TILE).take(np.unique(np.concatenate(_pairs_to_compare(table, percent))))


def _links_in_tile(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        node, root, n = (table[c].to_numpy() for c in ("node", "root", "n"))
        i, j = _pairs_to_compare(table, percent)
        links: list[tuple[int, int]] = []
        if len(i):
            used = np.unique(np.r_[i, j])
            sets = [np.frombuffer(table["shingles"][int(u)].as_buffer(), np.uint64) for u in used]
            shared = _shared_counts(sets)[np.searchsorted(used, i), np.searchsorted(used, j)]
            hit = _similar(shared, n[i], n[j], percent)
            links = _joining(zip(node[i[hit]].tolist(), node[j[hit]].tolist(), strict=True),
                             dict(zip(node.tolist(), root.tolist(), strict=True)))
        return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], schema=_LINKS)
    return compare


def _compare_in_tiles(open_: DataFrame, reps: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components in the buckets of ``open_`` (``key, node, n, root``).

    The members of a bucket's largest component are compared with the others only, and are sent
    once for each tile of those.
    """
    def parts(classes, shingles):
        return F.greatest(F.ceil(classes / TILE_CLASSES), F.ceil(shingles / TILE_SHINGLES)).cast("int")

    sizes = open_.groupBy("key", "root").agg(F.count("*").alias("classes"), F.sum("n").alias("shingles"))
    sizes = sizes.groupBy("key").agg(F.max(F.struct("classes", "shingles", "root")).alias("main"),
                                     F.sum("classes").alias("classes"), F.sum("shingles").alias("shingles"))
    sizes = sizes.select("key", F.col("main.root").alias("main"), parts(F.col("main.classes"), F.col("main.shingles")).alias("of_main"),
                         parts(F.col("classes") - F.col("main.classes"), F.col("shingles") - F.col("main.shingles")).alias("of_others"))
    in_main = F.col("root") == F.col("main")
    tiles = (open_.join(sizes, "key")
             .withColumn("tile", F.when(in_main, F.col("of_others") + F.pmod(F.xxhash64("node"), "of_main"))
                         .otherwise(F.pmod(F.xxhash64("node"), "of_others")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("of_others") - 1 + F.when(in_main, 0).otherwise(F.col("of_main")))))
             .select("key", "node", "n", "root", "tile", F.least("tile", "other").alias("lo"), F.greatest("tile", "other").alias("hi")))
    tiles = tiles.join(reps.select("node", "bands"), "node").groupBy("key", "lo", "hi").applyInArrow(
        _rows_to_compare(percent), "key long, lo int, hi int, tile int, node long, root long, n long, bands array<long>")
    return (tiles.join(sets, "node").groupBy("key", "lo", "hi")
            .applyInArrow(_links_in_tile(percent), "a long, b long"))


def similar_components(reps: DataFrame, find_sets: Callable[[DataFrame], DataFrame], percent: int,
                       scratch: Scratch) -> DataFrame:
    """``node, root`` of all classes with links.

    ``reps`` has ``node, n, bands`` of each class; ``find_sets`` adds ``shingles`` to a table of nodes.
    """
    met = reps.select("node", "n", F.explode("bands").alias("key"))
    shared = scratch.keep(met.groupBy("key").count().where("count > 1").select("key", "count"), "shared")
    buckets = scratch.keep(met.join(shared, "key"), "buckets")
    met_nodes = scratch.keep(buckets.select("node").distinct(), "met")
    reps = scratch.keep(reps.select("node", "bands").join(met_nodes, "node"), "met-bands")
    sets = find_sets(met_nodes)
    links = roots = None
    for turn in range(3):
        known = buckets.withColumn("root", F.col("node")).withColumn("links", F.lit(0)) if roots is None else (
            buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            .join(links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links")),
                  "node", "left").fillna(0, ["links"]))
        known = scratch.keep(known, f"known{turn}")
        hub = F.struct("links", F.xxhash64("node", F.lit(turn)), "node", "root", "n")
        hubs = known.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.max(hub).alias("hub"))
        hubs = scratch.keep(hubs.where("least <> most").select("key", "hub"), f"hubs{turn}")
        if hubs.isEmpty():
            break
        if turn < 2:
            pairs = (known.join(hubs, "key").where("root <> hub.root")
                     .where(100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n"))
                     .select("hub.node", F.col("node").alias("other")).distinct())
            common = F.array_intersect("hub_bands", "bands")
            pairs = (pairs.select(F.col("node").alias("hub"), F.col("other").alias("node")).join(reps, "node")
                     .join(reps.select(F.col("node").alias("hub"), F.col("bands").alias("hub_bands")), "hub")
                     .where(F.size(common) >= SHARED).select("hub", "node"))
            pairs = scratch.keep(pairs, f"pairs{turn}")
            found = _compare_with_hubs(pairs, sets, percent, scratch, turn)
        else:  # two classes alone in a bucket have been compared
            found = _compare_in_tiles(known.where("count > 2").join(hubs.select("key"), "key", "left_semi"), reps, sets, percent)
        found = scratch.keep(found, f"links{turn}")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            roots = connected_components(links, Scratch(scratch.spark, "minhash-components"), FINISH_LINKS)
    return roots if roots is not None else reps.select("node", F.col("node").alias("root")).where("false")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each row of ``docs``.

    Documents are linked when they share at least ``percent`` per cent of all different shingles
    that either has; ``component_id`` is the smallest ``doc_id`` that a chain of links leads to,
    and that document is kept.  Needs ``doc_id`` and ``text``; other columns are ignored.

    Null texts and texts without words are linked with nothing.  Long texts are compared whole.
    Repeated rows are each returned, with the same verdict, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "minhash")
    rows = scratch.keep(signed_sets(docs, words, percent).withColumn("row", F.monotonically_increasing_id()), "rows")
    filled = rows.where("n > 0")
    classes = scratch.keep(filled.groupBy("digest").agg(
        F.min("row").alias("node"), F.min(F.struct("doc_id", "key")).alias("first"), F.min("doc_id").alias("first_id")), "classes")
    reps = scratch.keep(filled.select(F.col("row").alias("node"), "n", "bands")
                        .join(classes.select("node"), "node", "left_semi"), "reps")

    def find_sets(nodes: DataFrame) -> DataFrame:
        chosen = scratch.keep(classes.select("node", "first.*").join(nodes, "node"), "chosen")
        return sets_of(chosen, docs, words, scratch)

    roots = similar_components(reps, find_sets, percent, scratch)
    named = scratch.keep(classes.join(roots, "node", "left").select(
        "digest", "first_id", F.coalesce("root", "node").alias("root")), "named")
    firsts = scratch.keep(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "firsts")
    named = scratch.keep(named.join(firsts, "root").select("digest", "component_id"), "components")
    placed = (filled.select("doc_id", "n", "digest").join(named, "digest").select("doc_id", "n", "component_id")
              .unionByName(rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))))
    return placed.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)
