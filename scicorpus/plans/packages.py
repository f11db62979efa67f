"""From downloaded packages to a deduplicated corpus, in one run.

Packages (table ``oa_packages``) are archives and file lists as downloaded.  The run unpacks
those of a batch range, extracts the openly licensed, readable articles, writes them as shards,
groups them by topic and drops near-duplicates within each topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonl import encode_text_line_udf
from ..functions.text import text_prefix
from ..operators import clustering as C
from ..operators import dedup as D
from ..operators.ordering import dense_rank_within
from ..operators.sharding import DEFAULT_CAP, write_jsonl_shards
from ..operators.sinks import write_keyed_text_files
from ..sources.archives import batch_names, batch_of_archive
from ..sources.manifests import is_missing_cell, license_filter
from ..sources.packages import unpack_packages
from ..sources.tables import read_table
from ..storage import materialize
from .build import extract_listed, latest_records, shard_records
from .common import JobRun


@dataclass
class PackageRecords:
    """What a set of packages holds.

    ``records``: ``seq, batch, package_id, name, line_no, accession_id, member, text``, numbered
    by batch, package and name.  ``rejects``: licensed list lines without a record, with their
    status.  ``failures``: packages that can't be read.
    """

    records: DataFrame
    rejects: DataFrame
    failures: DataFrame


def package_records(packages: DataFrame, scratch: str, by_batch: bool = True) -> PackageRecords:
    """The openly licensed, readable articles of ``packages`` (table rows with ``batch``).

    Each package is a world of its own: its list names members of its archive, the last file
    under a path counts, and of several lines with one output name the last usable one does.
    """
    lines, members, failures = unpack_packages(packages, f"{scratch}/unpacked")
    listed = license_filter(lines).where(~is_missing_cell(F.col("article_file")))
    # extraction calls whatever an archive and its list share a batch
    manifest = listed.select(F.col("package_id").alias("batch"), "seq", F.col("article_file").alias("member"))
    outcome = materialize(extract_listed(manifest, members.withColumnRenamed("package_id", "batch"), readable=True),
                          f"{scratch}/outcome")
    rejects = outcome.where("status <> 'ok'").select(F.col("batch").alias("package_id"), "seq", "member", "status")
    found = latest_records(outcome.where("status = 'ok'")).select(
        F.col("batch").alias("package_id"), "name", F.col("seq").alias("line_no"), "member", "text")
    found = (found.join(packages.select("package_id", "batch"), "package_id")
             .join(lines.select("package_id", F.col("seq").alias("line_no"), "accession_id"), ["package_id", "line_no"]))
    order = ["batch", "package_id", "name"] if by_batch else ["package_id", "name"]
    records = materialize(dense_rank_within(materialize(found, f"{scratch}/found"), [], order, "seq", f"{scratch}/rank"),
                          f"{scratch}/records")
    return PackageRecords(records, rejects, failures)


def topic_labels(texts: DataFrame, stop_words: DataFrame, k: int, seed: int, scratch: str) -> DataFrame:
    """``seq, cluster_id`` of ``texts`` (``seq, text``), from k-means fitted on them."""
    if k == 1 or texts.isEmpty():
        return texts.select("seq", F.lit(0).alias("cluster_id"))
    vectors = C.hashed_vectors(C.tokenize(texts.select("seq", "text"), stop_words, ["seq"])).select("seq", "vector")
    vectors = materialize(vectors, f"{scratch}/vectors")
    model = C.fit_kmeans(vectors, k, seed, scratch=f"{scratch}/distinct")
    return materialize(model.transform(vectors).select("seq", F.col("cluster_id").cast("int")), f"{scratch}/labels")


def _selected(spark: SparkSession, tables: str, start: int, end: int) -> DataFrame:
    packages = read_table(spark, tables, "oa_packages").withColumn("batch", batch_of_archive(F.col("archive")))
    return packages.where(F.col("batch").isin(batch_names(start, end)))


def archives_to_dedup_corpus_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                                 k: int = C.DEFAULT_K, seed: int = C.DEFAULT_SEED, cap: int = DEFAULT_CAP,
                                 out_dir: str | None = None) -> DataFrame:
    """Articles of the downloaded packages, each with its topic and whether it is a near-duplicate.

    Texts move only while they are extracted and written.  Topics are learned from term vectors,
    and duplicates are found from keys and the first 128 characters.

    Leaves in its run folder: ``shards`` (``<batch>_<n>.jsonl`` with all records), ``survivors``
    (``dedup_<topic>.jsonl``), ``logs`` (original and removed records per topic), ``rejects`` and
    ``failures``.
    """
    run = JobRun(spark, "archives_to_dedup_corpus", out_dir)
    found = package_records(_selected(spark, tables, start, end), run.tmp("packages"))
    found.failures.write.parquet(run.own("failures"))
    found.rejects.write.parquet(run.own("rejects"))
    placed = materialize(shard_records(found.records, cap, run.tmp("shards"), ("package_id", "name")), run.tmp("placed"))
    write_jsonl_shards(placed, run.own("shards"), "batch", "new_shard", ("pos",), "line")

    labels = topic_labels(found.records, read_table(spark, tables, "stop_words"), k, seed, run.tmp("topics"))
    openings = found.records.select("seq", text_prefix("text").alias("text")).join(labels, "seq")
    flags = D.greedy_flags(openings, "cluster_id", "seq", "text", run.tmp("dedup"))
    flags = materialize(flags.select(F.col("_b").cast("int").alias("cluster_id"), F.col("_o").alias("seq"), "is_duplicate"),
                        run.tmp("flags"))
    (flags.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("original_lines"), F.count_if("is_duplicate").alias("removed_lines"))
     .write.parquet(run.own("logs")))
    flagged = found.records.join(flags, "seq")
    flagged.write.parquet(run.own("result"))
    flagged = spark.read.parquet(run.own("result"))
    survivors = flagged.where(~F.col("is_duplicate")).select("cluster_id", "seq", encode_text_line_udf("text").alias("line"))
    write_keyed_text_files(materialize(survivors, run.tmp("survivors")), run.own("survivors"), "cluster_id", ("seq",), "line",
                           "dedup_%04d.jsonl")
    run.cleanup()
    return flagged.select("package_id", "batch", "name", "member", "text", "cluster_id", "is_duplicate")
