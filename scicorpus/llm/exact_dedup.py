"""Exact deduplication: one document stays of each group of equal texts.

Texts are equal when they are identical after deleting the white space characters
``[\\x20\\x09-\\x0D]``; a null text counts as empty.

1. One pass over the texts keeps a narrow row per document: a 128-bit digest of the
   normalised text, its length and its SHA-256.
2. Rows are counted per digest.  Counts and choices are combined before each shuffle, so a
   text that makes up a third of the corpus arrives as one row per task.
3. Digests found more than once are not trusted: the least and the greatest text of each
   group are compared byte by byte.  They differ only if the group holds a collision, and
   such a group is then divided by its texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import WHITE_SPACE, Scratch, documents, pick_rows, text_or_empty, with_row_keys


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE + "+", "")


def md5_digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = md5_digest) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  The row with the most
    code points in its original text stays, then the one with the smallest ``doc_id``.
    Null and empty texts form one group.  Rows that repeat a ``doc_id`` and its text are each
    returned, all with the same verdict.  An empty table gives no rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    texts = docs.select("doc_id", normalised().alias("norm"),
                        F.length(text_or_empty()).alias("n_chars"))
    facts = scratch.keep(texts.select(
        "doc_id", "n_chars", digest(F.col("norm")).alias("digest"),
        F.unhex(F.sha2(F.col("norm"), 256)).alias("sha")), "facts")
    repeated = scratch.keep(facts.groupBy("digest").count().where("count > 1").select("digest"), "repeated")
    collided = scratch.keep(_collisions(texts, repeated, digest), "collided")
    if collided.isEmpty():
        facts = facts.withColumn("exact", F.lit(None).cast("string"))
    else:
        facts = scratch.keep(_with_exact_texts(texts, collided, digest), "exact-facts")

    best = facts.groupBy("digest", "exact").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id")).alias("best"))
    # written first, so that the join below is free to split a large group over tasks
    best = scratch.keep(best.select(F.col("digest").alias("d"), F.col("exact").alias("e"), "group_size",
                                    F.col("best.doc_id").alias("keep_id")), "best")
    return (facts.join(best, (F.col("digest") == F.col("d")) & F.col("exact").eqNullSafe(F.col("e")))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def _collisions(texts: DataFrame, repeated: DataFrame, digest) -> DataFrame:
    """Digests that stand for more than one text."""
    same = texts.select("norm", digest(F.col("norm")).alias("digest")).join(repeated, "digest")
    # grouping by a derived key gives the groups a shuffle of their own: the join above may
    # then split a large group over tasks, and each task sends on two texts of it at most
    return (same.groupBy(F.hex("digest").alias("key"))
            .agg(F.min("norm").alias("least"), F.max("norm").alias("greatest"))
            .where("least <> greatest").select(F.unhex("key").alias("digest")))


def _with_exact_texts(texts: DataFrame, collided: DataFrame, digest) -> DataFrame:
    """The facts again, with the text itself as a second key wherever digests collided."""
    marked = collided.select("digest", F.lit(True).alias("hit"))
    return (texts.withColumn("digest", digest(F.col("norm"))).join(marked, "digest", "left")
            .select("doc_id", "n_chars", "digest", F.unhex(F.sha2(F.col("norm"), 256)).alias("sha"),
                    F.when(F.col("hit"), F.col("norm")).alias("exact")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without its exact copies, all columns kept.

    Rows are told apart by themselves, so different texts stay even if they share a ``doc_id``
    or have none.  A row repeated whole stays once.
    """
    rows = with_row_keys(docs)
    verdicts = exact_groups(rows.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
    stay = verdicts.where("kept").groupBy("doc_id._row").agg(F.count("*").alias("_n"))
    return pick_rows(rows, stay).select(*docs.columns)


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of the documents table, and the document that stays for each."""
    return exact_groups(documents(spark, tables_dir))
