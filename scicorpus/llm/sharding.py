"""Sharding through a fixed set of virtual slots.

Records are hashed into thousands of slots and never leave their slot.  A small table maps
each slot to a shard.  To rebalance, or to add a shard, only that table changes: a new
version of it moves hardly more bytes than the change needs, and other slots stay where they are.

Everything is SQL.  The slot table has a fixed number of rows, whatever the corpus holds;
only it is handled as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..storage import scratch_dir
from .tables import Scratch, documents, text_or_empty, utf8

N_SLOTS = 4096


def with_slots(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of each row.

    The size is the text's UTF-8 bytes plus 1; a null text has none.  The slot depends on
    the id and the text, so rows that share an id don't pile up in a slot.
    """
    return docs.select(
        "doc_id", (F.octet_length(text_or_empty()) + F.lit(1)).cast("long").alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slots)).cast("int").alias("virtual_slot"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"),
                                            F.count("*").alias("slot_rows"))


def edit_slot_map(sizes: DataFrame, n_shards: int, slot_map: DataFrame | None = None,
                  tolerance: float = 0.01) -> DataFrame:
    """The next version of the slot-to-shard map: ``virtual_slot, shard``, one row per slot.

    Slots are taken from the largest to the smallest.  A slot stays on the shard that
    ``slot_map`` gives it while that shard holds at most an even share of all bytes plus
    ``tolerance``; otherwise it goes to the shard that holds least so far.  Without a map all
    slots are placed anew.  An empty ``sizes`` gives an empty map.
    """
    if slot_map is None:
        placed = sizes.withColumn("old", F.lit(None).cast("int"))
    else:
        placed = sizes.join(slot_map.select("virtual_slot", F.col("shard").alias("old")),
                            "virtual_slot", "left")
    return (placed.agg(
        F.sort_array(F.collect_list(F.struct("slot_bytes", "virtual_slot", "old")), False).alias("slots"),
        (F.sum("slot_bytes") / n_shards * (1 + tolerance)).alias("share"))
        .where("share is not null")
        .selectExpr(f"""
            aggregate(slots,
              named_struct('loads', array_repeat(0L, {n_shards}), 'shards', cast(array() as array<int>)),
              (state, s) -> transform(
                array(if(s.old < {n_shards} and state.loads[s.old] + s.slot_bytes <= share, s.old,
                         cast(array_position(state.loads, array_min(state.loads)) - 1 as int))),
                shard -> named_struct(
                  'loads', transform(state.loads, (x, i) -> if(i = shard, x + s.slot_bytes, x)),
                  'shards', array_append(state.shards, shard)))[0]).shards as shards""", "slots")
        .select(F.explode(F.arrays_zip("slots", "shards")).alias("x"))
        .select(F.col("x.slots.virtual_slot").alias("virtual_slot"), F.col("x.shards").alias("shard")))


def place(rows: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.

    Rows are numbered within their virtual slot, and each slot starts where the one before it
    on the same shard ends.  ``rows`` needs stable values, as rows of a written table have.
    """
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    starts = (sizes.join(slot_map, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("first")))
    within = W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within))
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot at most
            .withColumn("slot", F.col("first") + F.col("nth") - 1).drop("first", "nth"))


def save_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map below ``folder``; older versions stay readable."""
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def shard_documents(docs: DataFrame, n_shards: int = 8, n_slots: int = N_SLOTS,
                    map_folder: str | None = None) -> DataFrame:
    """Put every row into one of ``n_shards`` shards of nearly equal size in bytes.

    Needs ``doc_id`` and ``text``; other columns are ignored, and either may be null.  Repeated
    rows each get a place.  The map is written below ``map_folder`` as version 0.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, slot``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sharding")
    rows = scratch.keep(with_slots(docs, n_slots), "rows")
    sizes = scratch.keep(slot_sizes(rows).coalesce(1), "sizes")
    slot_map = save_slot_map(edit_slot_map(sizes, n_shards),
                             map_folder or scratch_dir(spark, "slot-map"), 0)
    return place(rows, sizes, slot_map)


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 8 shards of nearly equal bytes.

    Shards are balanced by the bytes they hold, so there is no shard for a count grown by one.
    """
    return shard_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
