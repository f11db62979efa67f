"""Jobs over the published JSONL shards (table ``corpus_lines``).

Each job takes a Spark session and the folder holding the input tables and returns a
DataFrame.  Jobs that must leave files behind (quarantine, combined corpus, shards,
dedup survivors and logs) write them below the output root (see ``scicorpus.storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import dedup as D
from ..operators.ordering import dense_rank_within
from ..operators.sharding import DEFAULT_CAP, shard_assign, text_projection, with_line_size, write_jsonl_shards
from ..operators.sinks import write_keyed_text_files
from ..sources.corpus_lines import (classified_corpus, has_text_filter, parse_corpus_lines,
                                    string_text_rows, validate_corpus_lines, with_batch)
from ..sources.tables import read_table
from ..storage import materialize
from .common import JobRun


def _classified(run: JobRun, tables: str) -> DataFrame:
    return classified_corpus(run.spark, read_table(run.spark, tables, "corpus_lines"), run.tmp("classified"))


def _write_quarantine(run: JobRun, classified: DataFrame) -> None:
    (classified.where(F.col("status") == "malformed").select("shard", "line_no", "line")
     .write.mode("overwrite").parquet(run.path("quarantine")))


def validate_corpus_lines_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Status and extra-field count of every line; malformed lines go to quarantine."""
    run = JobRun(spark, "validate_corpus_lines", out_dir)
    classified = _classified(run, tables)
    _write_quarantine(run, classified)
    return run.finish(validate_corpus_lines(classified))


def parse_corpus_lines_job(spark: SparkSession, tables: str, out_dir: str | None = None,
                           strict: bool = False) -> DataFrame:
    """JSON-object lines with has_text, decoded text and the raw line; the rest quarantined."""
    run = JobRun(spark, "parse_corpus_lines", out_dir)
    classified = _classified(run, tables)
    parsed = parse_corpus_lines(classified, strict=strict)
    _write_quarantine(run, classified)
    return run.finish(parsed)


def has_text_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that carry a ``text`` member (an explicit null passes)."""
    run = JobRun(spark, "has_text_filter")
    return run.finish(has_text_filter(_classified(run, tables)))


def _string_job(name: str, spark: SparkSession, tables: str, out) -> DataFrame:
    run = JobRun(spark, name)
    rows = string_text_rows(_classified(run, tables))
    return run.finish(rows.select("shard", "line_no", out))


def linebreak_strip_job(spark: SparkSession, tables: str) -> DataFrame:
    """Line breaks deleted, ends stripped."""
    return _string_job("linebreak_strip", spark, tables, T.linebreak_strip("text").alias("out"))


def bracket_scrub_job(spark: SparkSession, tables: str) -> DataFrame:
    """Empty and citation-like bracket groups deleted by the six ordered rules."""
    return _string_job("bracket_scrub", spark, tables, T.bracket_scrub("text").alias("out"))


def leading_fragment_trim_job(spark: SparkSession, tables: str) -> DataFrame:
    """Leading fragments dropped until a sentence starts with an uppercase letter."""
    return _string_job("leading_fragment_trim", spark, tables, T.leading_fragment_trim("text").alias("out"))


def clean_corpus_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The full string cleaning of the build applied to published texts."""
    run = JobRun(spark, "clean_corpus_text")
    rows = string_text_rows(_classified(run, tables))
    out = rows.select("shard", "line_no", "text", T.clean_text("text").alias("out"))
    return run.finish(out.select("shard", "line_no", "out", (F.col("out") != F.col("text")).alias("changed")))


def text_projection_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each string text re-encoded as the writer's ASCII ``{"text": ...}`` line, with its size."""
    run = JobRun(spark, "text_projection")
    rows = string_text_rows(_classified(run, tables))
    return run.finish(text_projection(rows).select("shard", "line_no", "out", "size"))


def corpus_line_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per shard (and in total, shard null): lines by status, characters and bytes."""
    run = JobRun(spark, "corpus_line_counts")
    classified = _classified(run, tables)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for status in ("ok", "empty_text", "null_text", "no_text", "not_string", "malformed"):
        aggs.append(F.count_if(F.col("status") == status).alias(status))
    aggs.append(F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("chars"))
    aggs.append(F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("bytes"))
    return run.finish(classified.rollup("shard").agg(*aggs))


def approx_distinct_prefixes_job(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per shard: exact line count, HyperLogLog estimate of distinct 128-character openings."""
    run = JobRun(spark, "approx_distinct_prefixes")
    rows = string_text_rows(_classified(run, tables))
    agg = rows.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(T.text_prefix("text"), rsd).alias("prefixes"))
    return run.finish(agg.withColumn("est_pairs", (F.col("prefixes") * (F.col("prefixes") - 1) / 2).cast("bigint")))


def combine_shards_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """All lines of all shards as one corpus ordered by batch, shard number, line.

    Also writes the combined corpus as JSONL text (part files in ``seq`` order).
    """
    run = JobRun(spark, "combine_shards", out_dir)
    lines = with_batch(read_table(spark, tables, "corpus_lines"))
    numbered = dense_rank_within(lines.select("batch", "shard_no", "line_no", "line"), [],
                                 ["batch", "shard_no", "line_no"], "seq", run.tmp("ranked"))
    numbered = numbered.select("seq", "batch", "shard_no", "line_no", "line")
    result = run.finish(numbered, "rows")
    (result.repartitionByRange("seq").sortWithinPartitions("seq").select("line")
     .write.mode("overwrite").text(run.path("combined.jsonl")))
    return result


def _dedup_rows(run: JobRun, tables: str) -> DataFrame:
    return has_text_filter(_classified(run, tables))


def similar_pairs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of lines of one shard whose 128-character openings are at least half similar."""
    run = JobRun(spark, "similar_pairs")
    pairs = D.similar_pairs(_dedup_rows(run, tables), "shard", "line_no", "text", run.tmp("pairs"))
    return run.finish(pairs.select("shard", "earlier", "later", "similarity"))


def greedy_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate flag of each line with a text member, greedy within its shard in line order."""
    run = JobRun(spark, "greedy_dedup")
    flags = D.greedy_flags(_dedup_rows(run, tables), "shard", "line_no", "text", run.tmp("dedup"))
    return run.finish(flags.select(F.col("_b").alias("shard"), F.col("_o").alias("line_no"), "is_duplicate"))


def dedup_whole_corpus_job(spark: SparkSession, tables: str) -> DataFrame:
    """Greedy dedup of the whole combined corpus as one block (the unblocked answer)."""
    run = JobRun(spark, "dedup_whole_corpus")
    rows = with_batch(_dedup_rows(run, tables))
    numbered = dense_rank_within(rows, [], ["batch", "shard_no", "line_no"], "seq", run.tmp("ranked"))
    numbered = numbered.withColumn("_all", F.lit("corpus"))
    flags = D.greedy_flags(numbered, "_all", "seq", "text", run.tmp("dedup"))
    out = numbered.select("seq", "shard", "line_no").join(
        flags.select(F.col("_o").alias("seq"), "is_duplicate"), "seq")
    return run.finish(out.select("seq", "shard", "line_no", "is_duplicate"))


def prefix_groups_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of a shard sharing their first 128 characters: all but the first are duplicates."""
    run = JobRun(spark, "prefix_groups")
    rows = _dedup_rows(run, tables).where(F.col("text").isNotNull())
    grouped = (rows.groupBy("shard", T.text_prefix("text").alias("prefix"))
               .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"),
                    F.array_sort(F.collect_list("line_no")).alias("_all"))
               .where(F.col("lines") >= 2))
    return run.finish(grouped.select("shard", "prefix", "first_line", "lines",
                                     F.slice("_all", 2, F.size("_all")).alias("others")))


def _dedup_flags_with_objects(run: JobRun, tables: str):
    classified = _classified(run, tables)
    objects = classified.where(F.col("status") != "malformed")
    flags = D.greedy_flags(objects.where(F.col("has_text")), "shard", "line_no", "text", run.tmp("dedup"))
    flagged = objects.join(flags.select(F.col("_b").alias("shard"), F.col("_o").alias("line_no"), "is_duplicate"),
                           ["shard", "line_no"], "left")
    return classified, flagged


def dedup_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per shard: JSON-object lines and how many greedy dedup removes."""
    run = JobRun(spark, "dedup_stats")
    _, flagged = _dedup_flags_with_objects(run, tables)
    stats = flagged.groupBy("shard").agg(
        F.count(F.lit(1)).alias("original_lines"),
        F.count_if(F.coalesce(F.col("is_duplicate"), F.lit(False))).alias("removed_lines"))
    return run.finish(stats)


def dedup_clusters_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Each shard deduplicated on its own: survivors keep every field; a count log per shard.

    Writes ``dedup_<shard>`` survivor files (lines in order), a log ``<shard>.log`` with the
    original and removed counts of each shard, and ``quarantine`` (lines that are not JSON objects).
    """
    run = JobRun(spark, "dedup_clusters", out_dir)
    classified, flagged = _dedup_flags_with_objects(run, tables)
    survivors = flagged.where(F.col("has_text") & ~F.col("is_duplicate")).select("shard", "line_no", "line")
    numbered = dense_rank_within(survivors, ["shard"], ["line_no"], "seq", run.tmp("ranked"))
    out = materialize(numbered.select("shard", "line_no", "seq", "line"), run.own("rows"))
    logs = flagged.groupBy("shard").agg(
        F.count(F.lit(1)).alias("original_lines"),
        F.count_if(F.coalesce(F.col("is_duplicate"), F.lit(False))).alias("removed_lines"))
    logs = materialize(logs.select("shard", F.to_json(F.struct("original_lines", "removed_lines")).alias("line")),
                       run.tmp("logs"))
    _write_quarantine(run, classified)
    write_keyed_text_files(out, run.own("survivors"), "shard", ("seq",), "line", "dedup_%s")
    write_keyed_text_files(logs, run.own("logs"), "shard", (), "line", "%s.log")
    run.cleanup()
    return out


def shard_assign_job(spark: SparkSession, tables: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Next-fit shard number of every string-text line, per batch, under a byte cap."""
    run = JobRun(spark, "shard_assign")
    rows = with_line_size(with_batch(string_text_rows(_classified(run, tables))))
    assigned = shard_assign(rows, "batch", ["shard_no", "line_no"], "size", run.tmp("pack"), cap)
    return run.finish(assigned.select("batch", "shard", "line_no", "size", "new_shard"))


def write_shards_job(spark: SparkSession, tables: str, cap: int = DEFAULT_CAP,
                     out_dir: str | None = None) -> DataFrame:
    """Write the packed records as ``<batch>_<n>.jsonl`` files and list the files written."""
    run = JobRun(spark, "write_shards", out_dir)
    rows = with_line_size(with_batch(string_text_rows(_classified(run, tables))))
    assigned = shard_assign(rows, "batch", ["shard_no", "line_no"], "size", run.tmp("pack"), cap)
    encoded = text_projection(assigned.select("batch", "shard_no", "line_no", "text", "new_shard"))
    encoded = encoded.select("batch", "new_shard", "shard_no", "line_no", F.col("out").alias("line"))
    staged = run.tmp("encoded")
    encoded.write.mode("overwrite").parquet(staged)
    encoded = spark.read.parquet(staged)
    listing = write_jsonl_shards(encoded, run.own("shards"), "batch", "new_shard", ("shard_no", "line_no"), "line")
    listing = listing.select("batch", F.col("shard").cast("int").alias("new_shard"), "file", "lines",
                             F.col("bytes").cast("bigint").alias("bytes"))
    return run.finish(listing, "files")
