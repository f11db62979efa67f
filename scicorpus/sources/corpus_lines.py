"""Published JSONL corpus shards.

A shard file ``PMC{nnn}xxxxxx_{n}.jsonl`` holds one ``{"text": ...}`` object per line.
The raw lines arrive as ``(shard, line_no, line)`` rows; ``line_no`` gives the order
inside a shard.  Every line is classified once, strictly, before anything trusts it:

``malformed``  not one complete RFC 8259 value, or not an object;
``no_text``    an object without a member named exactly ``text``;
``null_text``, ``not_string``, ``empty_text``, ``ok`` by the value of ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonl import parse_line_udf
from ..storage import materialize

SHARD_NAME = r"^(.*)_(\d+)\.jsonl$"


def read_jsonl_lines(spark: SparkSession, paths) -> DataFrame:
    """Raw lines of JSONL files as (shard, line_no, line).

    ``line_no`` is the byte offset of the line's split plus its position in the split,
    which increases with the line's position in the file.
    """
    raw = spark.read.text(paths).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"([^/]*)$", 1).alias("shard"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"))
    return raw.select("shard", (F.col("_block") * F.lit(1 << 20) + F.col("_mid") % F.lit(1 << 33)).alias("line_no"),
                      "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add status, extra_fields, has_text and the decoded string text to each line."""
    parsed = lines.withColumn("_parsed", parse_line_udf(F.col("line")))
    return parsed.select(*[c for c in lines.columns], "_parsed.*")


def validate_corpus_lines(classified: DataFrame) -> DataFrame:
    return classified.select("shard", "line_no", "status", "extra_fields")


def parse_corpus_lines(classified: DataFrame, strict: bool = False) -> DataFrame:
    """JSON-object lines with has_text, text and the raw line.

    In strict mode a line that is not a JSON object fails the job, as a plain JSON reader
    would; by default such lines are left out here and written to quarantine by the job.
    """
    if strict:
        bad = classified.where(F.col("status") == "malformed").select("shard", "line_no").limit(1).collect()
        if bad:
            raise ValueError(f"line {bad[0]['line_no']} of {bad[0]['shard']} is not a JSON object")
    return (classified.where(F.col("status") != "malformed")
            .select("shard", "line_no", "has_text", "text", "line"))


def has_text_filter(classified: DataFrame) -> DataFrame:
    """Lines that are objects with a ``text`` member, whatever its value."""
    return classified.where(F.col("has_text")).select("shard", "line_no", "text")


def string_text_rows(classified: DataFrame) -> DataFrame:
    """Lines whose ``text`` is a string (empty included)."""
    return (classified.where(F.col("status").isin("ok", "empty_text"))
            .select("shard", "line_no", "text"))


def with_batch(df: DataFrame) -> DataFrame:
    """Add ``batch`` (the part before ``_n.jsonl``) and numeric ``shard_no``."""
    return (df.withColumn("batch", F.regexp_extract("shard", SHARD_NAME, 1))
              .withColumn("shard_no", F.regexp_extract("shard", SHARD_NAME, 2).cast("int")))


def classified_corpus(spark: SparkSession, lines: DataFrame, scratch: str) -> DataFrame:
    """Classify once and keep the result, since several outputs read it."""
    return materialize(classify_lines(lines), scratch)
