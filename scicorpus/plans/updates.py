"""What the daily incremental archives change in a corpus built from the baseline archives.

Incremental archives ``oa_comm_xml.incr.<date>.tar.gz`` come after the baseline snapshot, each
with its own file list.  They bring new articles, newer versions of old ones, and in their lists
the current licence and retraction of an article.  An archive's date alone says what is newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.selection import output_name
from ..operators.sharding import DEFAULT_CAP, write_jsonl_shards
from ..sources.archives import ARCHIVE_PREFIX, SNAPSHOT, baseline_members, batch_names, batch_of_archive
from ..sources.manifests import OPEN_LICENSES, batch_of_file_list, is_missing_cell, license_filter
from ..sources.tables import read_table
from ..storage import materialize
from .build import extract_listed, extract_records, keep_by_batch, latest_records, shard_records
from .common import JobRun

CURRENT = "batch string, name string, archive string, member string, text string, change string"

ARTICLE_UPDATES_SQL = r"""
WITH copies AS (
  SELECT DISTINCT archive, position, member, modified, content FROM oa_members
), baseline AS (
  SELECT regexp_extract(archive, 'PMC\d+xxxxxx') AS batch, member, max(position) AS baseline_position,
         max_by(modified, position) AS base_modified, max_by(content, position) AS base_content
  FROM copies
  WHERE archive IN (SELECT 'oa_comm_xml.PMC' || lpad(n::VARCHAR, 3, '0') || 'xxxxxx.baseline.2023-12-18.tar.gz'
                    FROM range(11) t(n))
  GROUP BY ALL
), updates AS (
  SELECT *, regexp_extract(archive, '^oa_comm_xml\.incr\.(\d{4}-\d{2}-\d{2})\.tar\.gz$', 1) AS day FROM copies
)
SELECT batch, member, baseline_position, count(*) AS updates,
       count(*) FILTER (modified < base_modified) AS late,
       arg_max(archive, (day, position)) AS newest_archive, arg_max(position, (day, position)) AS newest_position,
       arg_max(modified < base_modified, (day, position)) AS newest_late,
       arg_max(content <> base_content, (day, position)) AS changed
FROM baseline JOIN updates USING (member)
WHERE day > '2023-12-18'
GROUP BY batch, member, baseline_position
"""


def update_date(name: Column, suffix: str = ".tar.gz") -> Column:
    """Date of an incremental archive (or file list) newer than the snapshot; null for any other name."""
    pattern = "^" + (ARCHIVE_PREFIX + "incr.").replace(".", r"\.") + r"(\d{4}-\d{2}-\d{2})" + suffix.replace(".", r"\.") + "$"
    date = F.regexp_extract(name, pattern, 1)
    return F.when(date > SNAPSHOT, date)


def article_updates(members: DataFrame, start: int = 0, end: int = 10) -> DataFrame:
    """Each baseline file that later archives bring again, compared with its newest copy.

    Contents are compared by SHA-256, made where the files are read, so no file is shuffled.
    ``late`` copies were modified before the baseline copy although they came after it.
    """
    def copies(rows: DataFrame, group: Column) -> DataFrame:
        return (rows.select(group.alias("group"), "archive", "position", "member", "modified",
                            F.sha2("content", 256).alias("digest"))
                .where(F.col("group").isNotNull()).dropDuplicates(["archive", "position"]))

    base = copies(baseline_members(members, start, end), F.col("batch"))
    base = (base.groupBy(F.col("group").alias("batch"), "member")
            .agg(F.max(F.struct("position", "modified", "digest")).alias("base")))
    newer = copies(members, update_date(F.col("archive")))
    late = F.coalesce(F.col("modified") < F.col("base.modified"), F.lit(False))
    paired = newer.join(base, "member").select(
        "batch", "member", "base", late.alias("late"),
        F.struct("group", "position", "archive", late.alias("late"), "digest").alias("copy"))
    return (paired.groupBy("batch", "member").agg(
        F.first("base").alias("base"), F.count(F.lit(1)).alias("updates"), F.count_if("late").alias("late"),
        F.max("copy").alias("newest"))
        .select("batch", "member", F.col("base.position").alias("baseline_position"), "updates", "late",
                F.col("newest.archive").alias("newest_archive"), F.col("newest.position").alias("newest_position"),
                F.col("newest.late").alias("newest_late"),
                (F.col("newest.digest") != F.col("base.digest")).alias("changed")))


def current_lines(file_lists: DataFrame, start: int = 0, end: int = 10) -> DataFrame:
    """``batch, accession_id, current``: the newest list line of each article of a batch.

    Later lists win over the batch's own baseline list, then later dates, then later lines.
    """
    line = F.struct(F.coalesce(update_date(F.col("list_file"), ".filelist.csv"), F.lit("")).alias("date"),
                    "line_no", "list_file", "license", "retracted")
    base = file_lists.withColumn("batch", batch_of_file_list(F.col("list_file"))).where(F.col("batch").isin(batch_names(start, end)))
    base = base.groupBy("batch", "accession_id").agg(F.max(line).alias("base"))
    newer = file_lists.where(update_date(F.col("list_file"), ".filelist.csv").isNotNull())
    newer = newer.groupBy("accession_id").agg(F.max(line).alias("newer"))
    return base.join(newer, "accession_id", "left").select("batch", "accession_id", F.coalesce("newer", "base").alias("current"))


def withdrawn(records: DataFrame, file_lists: DataFrame, start: int = 0, end: int = 10) -> DataFrame:
    """Those of ``records`` (``batch, name, seq``) whose article is now retracted or not openly licensed."""
    own = (file_lists.withColumn("batch", batch_of_file_list(F.col("list_file"))).where("batch <> ''")
           .select("batch", F.col("line_no").alias("seq"), "accession_id").distinct())
    state = records.join(own, ["batch", "seq"]).join(current_lines(file_lists, start, end), ["batch", "accession_id"])
    retracted = F.coalesce(F.col("current.retracted") == "yes", F.lit(False))
    closed = ~F.coalesce(F.col("current.license").isin(list(OPEN_LICENSES)), F.lit(False))
    return state.select("batch", "name", "accession_id", retracted.alias("retracted"), closed.alias("closed"),
                        "current.list_file", "current.line_no").where("retracted or closed")


def refreshed_records(file_lists: DataFrame, members: DataFrame, start: int, end: int, scratch: str) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of the baseline archives and all later ones together.

    All archives are extracted in one pass, each by its own list.  Of the records with one batch
    and output name the one from the latest archive is current; ``change`` compares it with the
    baseline's.
    """
    def selected(name: Column, batch: Column, suffix: str) -> Column:
        return F.coalesce(batch.isin(batch_names(start, end)), F.lit(False)) | update_date(name, suffix).isNotNull()

    lists = license_filter(file_lists).where(selected(F.col("list_file"), batch_of_file_list(F.col("list_file")), ".filelist.csv"))
    # here an archive is its own batch, until its records are told apart by their paths
    manifest = lists.where(~is_missing_cell(F.col("article_file"))).select(
        F.regexp_replace("list_file", r"\.filelist\.csv$", ".tar.gz").alias("batch"), F.col("line_no").alias("seq"),
        F.col("article_file").alias("member"))
    entries = members.where(selected(F.col("archive"), batch_of_archive(F.col("archive")), ".tar.gz"))
    outcome = materialize(extract_listed(manifest, entries.withColumn("batch", F.col("archive")), readable=True), f"{scratch}/outcome")
    rejects = outcome.where("status <> 'ok'").select(F.col("batch").alias("archive"), "seq", "member", "status")

    date = update_date(F.col("archive"))
    found = outcome.where("status = 'ok'").withColumnRenamed("batch", "archive")
    found = found.withColumn("batch", F.when(date.isNull(), batch_of_archive(F.col("archive")))
                             .otherwise(F.substring_index("member", "/", 1))).where(F.col("batch").isin(batch_names(start, end)))
    keys = found.select("batch", output_name("member").alias("name"), F.coalesce(date, F.lit("")).alias("date"), "seq",
                        "archive", "member", F.sha2("text", 256).alias("digest"))
    version = F.struct("date", "seq", "archive", "member", "digest")
    newest = keys.groupBy("batch", "name").agg(F.max(version).alias("now"), F.max(F.when(F.col("date") == "", version)).alias("base"))
    change = (F.when(F.col("base").isNull(), "added").when(F.col("base.digest") != F.col("now.digest"), "changed")
              .otherwise("unchanged"))
    current = newest.select("batch", "name", "now.archive", "now.seq", "now.member", change.alias("change"))
    return current.join(found.select("archive", "seq", "text"), ["archive", "seq"]), rejects


def article_updates_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Baseline files that the incremental archives bring again, and whether they changed."""
    run = JobRun(spark, "article_updates")
    return run.finish(article_updates(read_table(spark, tables, "oa_members"), start, end))


def withdrawn_articles_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Corpus records to take out: retracted since, or no longer under an open licence."""
    run = JobRun(spark, "withdrawn_articles")
    file_lists = read_table(spark, tables, "oa_file_lists")
    outcome = extract_records(file_lists, read_table(spark, tables, "oa_members"), start, end, True, True)
    records = materialize(latest_records(outcome.where("status = 'ok'")).select("batch", "name", "seq"), run.tmp("records"))
    return run.finish(withdrawn(records, file_lists, start, end))


def refresh_corpus_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10, cap: int = DEFAULT_CAP,
                       out_dir: str | None = None) -> DataFrame:
    """The readable corpus as of the latest incremental archive, with what changed in it.

    Leaves in its run folder: ``records`` by batch, ``shards`` (``<batch>_<n>.jsonl``) and
    ``rejects``, the licensed list lines that gave no record and therefore replaced nothing.
    """
    run = JobRun(spark, "refresh_corpus", out_dir)
    records, rejects = refreshed_records(read_table(spark, tables, "oa_file_lists"), read_table(spark, tables, "oa_members"),
                                         start, end, run.tmp("extracted"))
    rejects.write.parquet(run.own("rejects"))
    records = keep_by_batch(records.drop("seq"), run.own("records"), CURRENT)
    placed = materialize(shard_records(records, cap, run.tmp("shards")), run.tmp("placed"))
    write_jsonl_shards(placed, run.own("shards"), "batch", "new_shard", ("pos",), "line")
    run.cleanup()
    return records
