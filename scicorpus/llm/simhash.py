"""Near-duplicates by SimHash fingerprints that differ in few bits.

Documents with the same fingerprint are one class from the start.  To find classes within a
radius of r bits, every fingerprint is sent to all values within r/2 bits of it: two
fingerprints at most r apart meet at one of them at least.  What arrives at a value is not a
list of fingerprints but the set of bits that were flipped on the way, which is all it takes
to know them, and which can be combined before the shuffle.  Fingerprints that meet are
compared, and the links are followed to connected components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import Scratch, documents, map_batches, pick_rows, utf8, with_row_keys

SHINGLE_WORDS = 3
MAX_BITS = 2
#: shingles whose bits are counted at once
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Letters A-Z are lower-cased and shingles count as often as they occur.  A text of fewer
    words is one shingle; a text without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    found = text.lower().split()  # on bytes, both concern ASCII characters only
    if not found:
        return 0
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    else:
        shingles = iter([b" ".join(found)])
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` of each row of ``docs``."""
    def hashed(batch: dict[str, list]) -> dict[str, list]:
        return {"doc_id": batch["doc_id"], "fp": [fingerprint(text, words) for text in batch["text"]]}

    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    return map_batches(docs.select("doc_id", utf8().alias("text")), hashed, f"doc_id {id_type}, fp long")


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``fp``, distinct) within ``max_bits``.

    With an even radius, fingerprints that meet at a value are all within the radius of each
    other, so each is linked to the first of them only and no group is written out as pairs.
    """
    if max_bits == 0:
        return classes.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    if max_bits != 2:
        return _links_of_any_radius(classes, max_bits)
    flips = F.array(*(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)), F.lit(0))
    met = (classes.select("fp", F.explode(flips).alias("flip"))
           .select(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), "flip")
           .groupBy("value").agg(F.bit_or("flip").alias("flips"), F.count("*").alias("n")).where("n > 1"))
    # n counts the unflipped fingerprint too, which leaves no bit in flips
    members = F.filter(F.transform(flips, lambda flip: F.when(
        F.when(flip == 0, F.col("n") > F.bit_count("flips")).otherwise(F.col("flips").bitwiseAND(flip) != 0),
        F.col("value").bitwiseXOR(flip))), lambda fp: fp.isNotNull())
    return (met.select(members.alias("fps"))
            .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))


def _links_of_any_radius(classes: DataFrame, max_bits: int) -> DataFrame:
    """The same links where more, or fewer, than one bit may be flipped on both ways.

    With an odd radius one of two fingerprints takes the shorter half of the way, so all that
    meet are linked to one that did.
    """
    near = max_bits // 2
    masks = [(sum(1 << i if i < 63 else -(1 << 63) for i in bits), n <= near)
             for n in range(max_bits - near + 1) for bits in combinations(range(64), n)]
    masks = classes.sparkSession.createDataFrame(masks, "flip long, near boolean")
    met = (classes.select("fp").crossJoin(F.broadcast(masks))
           .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
           .agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("fps")))
    return met.where("a is not null").select("a", F.explode("fps").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row of ``docs``.

    Documents belong together when a chain of fingerprints, each at most ``max_bits`` from the
    next, connects them; ``component_id`` is the smallest ``doc_id`` among them.  Needs
    ``doc_id`` and ``text``; other columns are ignored.  Null texts and texts without words
    share the fingerprint 0.  Repeated rows are each returned.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.keep(fingerprints(docs, words), "rows")
    classes = scratch.keep(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = connected_components(near_links(classes, max_bits), scratch)
    named = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = scratch.keep(named, "named")
    firsts = scratch.keep(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "firsts")
    components = scratch.keep(named.join(firsts, "root").select("fp", "component_id"), "components")
    return rows.join(components, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    The one with the smallest ``doc_id`` stays.  Documents without words are not near-duplicates
    of anything worth keeping apart: they are one group too.  Rows are told apart by themselves,
    so different texts stay even if they share a ``doc_id`` or have none.
    """
    rows = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.groupBy(F.col("doc_id").alias("_row"), "component_id").agg(F.count("*").alias("_n"))
    stay = (groups.join(rows.select("_row", "doc_id").distinct(), "_row")
            .groupBy("component_id").agg(F.min(F.struct("doc_id", "_row", "_n")).alias("first")))
    return pick_rows(rows, stay.select("first._row", "first._n")).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(documents(spark, tables_dir))
