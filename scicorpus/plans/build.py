"""Extraction jobs and the corpus build (archives + file lists -> JSONL shards).

The build, per batch range:

1. select manifest lines (optionally only open licences) and look their paths up in the
   batch's baseline archive (status per line: missing, empty, undecodable, readable);
2. extract each readable article's text (the build's own rendering, or the readable
   per-tag rendering); lines that yield no text are rejected;
3. keep one record per output name (the last listed wins, as overwriting staged files
   implies) and stage the records partitioned by batch;
4. order each batch's records by name, pack them into shards under a byte cap by next-fit
   and write ``<batch>_<n>.jsonl`` files.

Rejected lines are written with their status.  Each run writes to a folder of its own.  When
it is complete, the table ``published`` names it as the current run of every batch in its
range, those without records included.  Other batches stay with the runs that built them, so a
build stopped half way can be resumed from any batch and ends with the same shards as one
uninterrupted run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonl import encode_text_line_udf
from ..operators import extraction as X
from ..operators import selection as S
from ..operators.alignment import word_losses
from ..operators.ordering import dense_rank_within, next_fit_shards
from ..operators.sharding import DEFAULT_CAP, check_shard_files, write_jsonl_shards
from ..sources import archives as A
from ..sources import manifests as M
from ..sources.archives import batch_names
from ..sources.tables import read_table
from ..storage import path_exists
from .common import JobRun

RECORDS = "batch string, name string, seq bigint, filepath string, text string"
PLACED = "batch string, new_shard int, pos bigint, name string, line string"
FILES = "batch string, new_shard int, file string, lines bigint, bytes bigint"
PUBLISHED = "batch string, run string, version bigint"
CHECKED = ("batch string, shard int, file string, planned_lines bigint, written_lines bigint, planned_bytes bigint, "
           "written_bytes bigint, wrong_lines bigint, status string")


def _ok_members(spark: SparkSession, tables: str) -> DataFrame:
    decoded = A.decode_members(read_table(spark, tables, "oa_members"))
    return decoded.where(F.col("status") == "ok").drop("status")


# ---------------------------------------------------------------------------------------
# Extraction steps over every decodable archive entry


def section_extract_job(spark: SparkSession, tables: str) -> DataFrame:
    """Abstract and body markup of each decodable entry (malformed XML recovered)."""
    run = JobRun(spark, "section_extract")
    out = X.section_extract(_ok_members(spark, tables)).drop("xml")
    return run.finish(out)


def citation_strip_job(spark: SparkSession, tables: str) -> DataFrame:
    """Section markup after the build's citation editing."""
    run = JobRun(spark, "citation_strip")
    out = X.section_extract(_ok_members(spark, tables)).drop("xml")
    out = X.citation_strip(X.citation_strip(out, "abstract_xml"), "body_xml")
    return run.finish(out.select("archive", "position", "member", "abstract_xml", "body_xml"))


def element_prune_job(spark: SparkSession, tables: str) -> DataFrame:
    """Section markup with titles, citations, figures, tables and formulae removed."""
    run = JobRun(spark, "element_prune")
    out = X.section_extract(_ok_members(spark, tables)).drop("xml")
    out = X.citation_strip(X.citation_strip(out, "abstract_xml"), "body_xml")
    out = X.element_prune(X.element_prune(out, "abstract_xml"), "body_xml")
    return run.finish(out.select("archive", "position", "member", "abstract_xml", "body_xml"))


def text_flatten_job(spark: SparkSession, tables: str) -> DataFrame:
    """Section text concatenated children first, before string cleaning."""
    run = JobRun(spark, "text_flatten")
    out = X.section_extract(_ok_members(spark, tables)).drop("xml")
    out = X.citation_strip(X.citation_strip(out, "abstract_xml"), "body_xml")
    out = X.element_prune(X.element_prune(out, "abstract_xml"), "body_xml")
    out = X.text_flatten(X.text_flatten(out, "abstract_xml", "abstract"), "body_xml", "body")
    return run.finish(out.select("archive", "position", "member", "abstract", "body"))


def article_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus text of each decodable entry exactly as the build computes it."""
    run = JobRun(spark, "article_text")
    out = X.article_text(_ok_members(spark, tables))
    return run.finish(out.select("archive", "position", "member", "abstract", "body", "text"))


def readable_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Readable text of each decodable entry (null when the XML is not well-formed)."""
    run = JobRun(spark, "readable_text")
    out = X.readable_text(_ok_members(spark, tables))
    return run.finish(out.select("archive", "position", "member", "text"))


def extraction_loss_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each article's readable text the build's own rendering loses, to choose between them.

    One row per decodable, well-formed entry.  ``lost_words`` of the readable text are missing from
    the build's text; ``moved_words`` are there in another order; ``added_words`` are the build's
    only, most of them made of two words run together.  ``longest_lost`` is the longest stretch of
    lost words, which tells whole lost passages from scattered words.
    """
    run = JobRun(spark, "extraction_loss")
    built = X.article_text(_ok_members(spark, tables)).withColumnRenamed("text", "built").drop("abstract", "body")
    both = X.readable_text(built).where(F.col("text").isNotNull()).select("archive", "position", "member", "text", "built")
    losses = word_losses(both, "text", "built")
    return run.finish(losses.select(
        "archive", "position", "member", F.col("words").alias("readable_words"), F.col("other_words").alias("build_words"),
        F.col("lost").alias("lost_words"), F.col("moved").alias("moved_words"), F.col("added").alias("added_words"),
        "longest_lost", F.try_divide("lost", "words").alias("lost_share")))


# ---------------------------------------------------------------------------------------
# Building records


def extract_listed(manifest: DataFrame, entries: DataFrame, readable: bool) -> DataFrame:
    """The outcome of each manifest line (``batch, seq, member``) and its text.

    ``entries`` has ``batch, position, member, content`` of the archives; ``batch`` may be any
    name that an archive shares with its list.  ``status`` is ``missing_file``, ``empty_file``,
    ``error``, ``no_content`` or ``ok``.
    """
    status = S.listed_member_status(manifest, S.winning_entries(entries))
    readable_lines = status.where(F.col("status") == "readable").drop("status")
    content = S.entry_content(entries, readable_lines)
    lines = (readable_lines.join(content, ["batch", "position"])
             .select("batch", "seq", "member", "position", A.decoded_text(F.col("content")).alias("xml")))
    texts = X.readable_text(lines) if readable else X.article_text(lines)
    return (status.join(texts.select("batch", "seq", "text"), ["batch", "seq"], "left")
            .withColumn("status", F.when(F.col("status") != "readable", F.col("status"))
                        .when(F.coalesce(F.col("text"), F.lit("")) == "", F.lit("no_content"))
                        .otherwise(F.lit("ok"))))


def extract_records(file_lists: DataFrame, members: DataFrame, start: int, end: int,
                    readable: bool, licensed_only: bool) -> DataFrame:
    """The outcome of each line of the baseline file lists of a batch range."""
    lists = M.license_filter(file_lists) if licensed_only else file_lists
    return extract_listed(M.read_manifests(lists, start, end), A.baseline_members(members, start, end), readable)


def latest_records(records: DataFrame) -> DataFrame:
    """(batch, name, seq, member, text): of records with the same output name, the greatest seq."""
    named = records.withColumn("name", S.output_name("member"))
    best = named.groupBy("batch", "name").agg(
        F.max_by(F.struct("seq", "member", "text"), "seq").alias("_w"))
    return best.select("batch", "name", "_w.seq", "_w.member", "_w.text")


def collapse_names(records: DataFrame) -> DataFrame:
    """One record per (batch, output name), with the path it is staged under."""
    return latest_records(records).select("batch", "name", "seq",
                                          F.concat(F.lit("xml_files/"), F.col("member")).alias("filepath"), "text")


def keep_by_batch(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` partitioned by batch and read it back; an empty table keeps its columns."""
    df.write.partitionBy("batch").parquet(path)
    return read_by_batch(df.sparkSession, path, schema)


def read_by_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[field.split()[0] for field in schema.split(", ")])


def publish_run(run: JobRun, start: int, end: int) -> None:
    """Make a complete run the current one of every batch in its range."""
    spark, path = run.spark, run.path("published")
    last = spark.read.schema(PUBLISHED).parquet(path).agg(F.max("version")).first()[0] if path_exists(spark, path) else 0
    rows = [(batch, run.id, (last or 0) + 1) for batch in batch_names(start, end)]
    if rows:
        spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(path)


def current_runs(spark: SparkSession, out: str, start: int = 0, end: int = 10) -> dict[str, list[str]]:
    """Folders of the current runs of a build output folder, each with the batches it stands for."""
    if start > end:
        return {}
    published = spark.read.schema(PUBLISHED).parquet(f"{out}/published")
    latest = (published.where(F.col("batch").isin(batch_names(start, end))).groupBy("batch")
              .agg(F.max(F.struct("version", "run"))["run"].alias("run")))
    folders: dict[str, list[str]] = {}
    for row in latest.orderBy("batch").collect():  # one row per batch
        folders.setdefault(f"{out}/runs/{row['run']}", []).append(row["batch"])
    return folders


def read_current(spark: SparkSession, out: str, sub: str, schema: str, start: int, end: int) -> DataFrame:
    """Table ``sub`` of the current runs, each for its own batches."""
    parts = [read_by_batch(spark, f"{folder}/{sub}", schema).where(F.col("batch").isin(batches))
             for folder, batches in current_runs(spark, out, start, end).items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _records_job(name: str, spark: SparkSession, tables: str, start: int, end: int, readable: bool,
                 licensed_only: bool, out_dir: str | None) -> tuple[JobRun, DataFrame, DataFrame]:
    """The run, the outcome of each manifest line, and the records that this run extracted."""
    run = JobRun(spark, name, out_dir)
    outcome = extract_records(read_table(spark, tables, "oa_file_lists"), read_table(spark, tables, "oa_members"),
                              start, end, readable, licensed_only)
    outcome_path = run.tmp("outcome")
    outcome.write.mode("overwrite").parquet(outcome_path)
    outcome = spark.read.parquet(outcome_path)
    (outcome.where(F.col("status") != "ok").select("batch", "seq", "member", "status")
     .write.partitionBy("batch").parquet(run.own("rejects")))
    records = keep_by_batch(collapse_names(outcome.where(F.col("status") == "ok")), run.own("records"), RECORDS)
    return run, outcome, records


def reject_report_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Per batch and outcome, the licensed manifest lines the readable build does not publish.

    Outcomes: ``missing_file``, ``empty_file``, ``error``, ``no_content`` and
    ``superseded`` (a later line with the same output name won).  Shows what the corpus
    silently loses and why.
    """
    run = JobRun(spark, "reject_report")
    outcome = extract_records(read_table(spark, tables, "oa_file_lists"), read_table(spark, tables, "oa_members"),
                              start, end, True, True)
    outcome = outcome.withColumn("name", S.output_name("member"))
    winners = (outcome.where(F.col("status") == "ok").groupBy("batch", "name")
               .agg(F.max("seq").alias("_win")))
    labelled = (outcome.join(winners, ["batch", "name"], "left")
                .withColumn("outcome", F.when((F.col("status") == "ok") & (F.col("seq") != F.col("_win")),
                                              F.lit("superseded")).otherwise(F.col("status")))
                .where(F.col("outcome") != "ok"))
    report = labelled.groupBy("batch", "outcome").agg(F.count(F.lit(1)).alias("lines"),
                                                      F.count_distinct("member").alias("members"))
    return run.finish(report)


def build_readable_records_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                               out_dir: str | None = None) -> DataFrame:
    """Openly licensed, readable article records, one per (batch, output name)."""
    run, _, records = _records_job("build_readable_records", spark, tables, start, end, True, True, out_dir)
    publish_run(run, start, end)
    run.cleanup()
    return records


def stage_records_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Records of the build's own extraction staged per batch, one per output name."""
    run, _, records = _records_job("stage_records", spark, tables, start, end, False, False, out_dir)
    publish_run(run, start, end)
    run.cleanup()
    return records


def valid_record_filter_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """Every manifest line with its outcome; rows with status 'ok' are the records."""
    run, outcome, _ = _records_job("valid_record_filter", spark, tables, start, end, False, False, out_dir)
    return run.finish(outcome.select("batch", "seq", "member", "status", "text"), "outcome")


def corpus_counts_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Per batch: listed files, extracted records and corpus lines written (one per name)."""
    run, outcome, records = _records_job("corpus_counts", spark, tables, start, end, False, False, None)
    per_batch = outcome.groupBy("batch").agg(F.count(F.lit(1)).alias("listed"),
                                             F.count_if(F.col("status") == "ok").alias("records"))
    lines = records.groupBy("batch").agg(F.count(F.lit(1)).alias("lines"))
    counts = per_batch.join(lines, "batch", "left").select(
        "batch", "listed", "records", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    return run.finish(counts, "counts")


# ---------------------------------------------------------------------------------------
# Shards


def shard_records(records: DataFrame, cap: int, scratch: str, order: tuple[str, ...] = ("name",)) -> DataFrame:
    """(batch, new_shard, pos, ``order``, line): records in order, packed by next-fit."""
    encoded = records.select("batch", *order, encode_text_line_udf(F.col("text")).alias("line"))
    encoded = encoded.withColumn("size", F.octet_length("line").cast("bigint"))
    packed = next_fit_shards(encoded, "batch", list(order), "size", cap, "new_shard", scratch + "/pack")
    placed = dense_rank_within(packed, ["batch", "new_shard"], list(order), "pos", scratch + "/pos")
    return placed.select("batch", "new_shard", "pos", *order, "line")


def _build_job(name: str, spark: SparkSession, tables: str, start: int, end: int, readable: bool,
               licensed_only: bool, cap: int, out_dir: str | None) -> DataFrame:
    run, _, records = _records_job(name, spark, tables, start, end, readable, licensed_only, out_dir)
    placed = shard_records(records, cap, run.tmp("shards"))
    placed = placed.select("batch", F.col("new_shard").cast("int"), F.col("pos").cast("bigint"), "name", "line")
    placed = keep_by_batch(placed, run.own("placed"), PLACED)
    listing = write_jsonl_shards(placed, run.own("shards"), "batch", "new_shard", ("pos",), "line")
    keep_by_batch(listing.select("batch", F.col("shard").alias("new_shard"), "file", "lines",
                                 F.col("bytes").cast("bigint")), run.own("files"), FILES)
    publish_run(run, start, end)
    run.cleanup()
    return placed


def read_built(spark: SparkSession, out: str, start: int = 0, end: int = 10) -> DataFrame:
    """The placed records of a build output folder for a batch range."""
    return read_current(spark, out, "placed", PLACED, start, end)


def shard_files(spark: SparkSession, out: str, start: int = 0, end: int = 10) -> list[str]:
    """Names of the current shard files of a build output folder."""
    files = read_current(spark, out, "files", FILES, start, end).select("file").collect()
    return sorted(r["file"] for r in files)


def build_readable_corpus_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                              cap: int = DEFAULT_CAP, out_dir: str | None = None) -> DataFrame:
    """Openly licensed articles to size-capped JSONL shards of readable text."""
    return _build_job("build_readable_corpus", spark, tables, start, end, True, True, cap, out_dir)


def build_corpus_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                     cap: int = DEFAULT_CAP, out_dir: str | None = None) -> DataFrame:
    """Listed articles to size-capped JSONL shards with the build's own extraction."""
    return _build_job("build_corpus", spark, tables, start, end, False, False, cap, out_dir)


def resume_corpus_build_job(spark: SparkSession, tables: str, stop_after: int = 4, start: int = 0,
                            end: int = 10, cap: int = DEFAULT_CAP, out_dir: str | None = None) -> DataFrame:
    """Build batches start..stop_after, then resume from the next batch into the same folder.

    Because every batch is published and numbered on its own, the folder ends up with
    exactly the shards of one uninterrupted run.
    """
    run = JobRun(spark, "resume_corpus_build", out_dir)
    first_end = min(max(stop_after, start - 1), end)
    if first_end >= start:
        _build_job("resume_corpus_build", spark, tables, start, first_end, False, False, cap, run.out)
    if first_end + 1 <= end:
        _build_job("resume_corpus_build", spark, tables, first_end + 1, end, False, False, cap, run.out)
    run.cleanup()
    return read_built(spark, run.out, start, end)


def check_built_shards(spark: SparkSession, out: str, scratch: str, start: int = 0, end: int = 10) -> DataFrame:
    """Compare the current shard files of a build output folder with the placement recorded for them."""
    checks = []
    for i, (folder, batches) in enumerate(current_runs(spark, out, start, end).items()):
        own = F.col("batch").isin(batches)
        placed = read_by_batch(spark, f"{folder}/placed", PLACED).where(own)
        checks.append(check_shard_files(placed, f"{folder}/shards", f"{scratch}/{i}").where(own))
    return reduce(DataFrame.unionByName, checks) if checks else spark.createDataFrame([], CHECKED)


def shard_file_check_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                         cap: int = DEFAULT_CAP, out_dir: str | None = None) -> DataFrame:
    """Build the corpus shards, then re-read every written file and audit it against the plan.

    One row per shard file with planned and written line counts and bytes, the number of
    positions whose line is missing, extra or different, and a status (``ok``,
    ``missing``, ``unplanned`` for stale files, ``mismatch``).  Catches partial, stale and
    reordered shard files before they are published.
    """
    run = JobRun(spark, "shard_file_check", out_dir)
    _build_job("shard_file_check", spark, tables, start, end, False, False, cap, run.out)
    return run.finish(check_built_shards(spark, run.out, run.tmp("check"), start, end), "check")
