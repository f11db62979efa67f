"""File lists (manifests) of the archives and the open-licence filter.

Each archive comes with a CSV file list; its first column names a member path.  The
build keeps a line when that cell is present (pandas' default missing-value markers
count as absent), keeps the file's order and any repeated lines, and ignores the other
columns.  The documented selection keeps only articles licensed exactly ``CC BY`` or
``CC0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .archives import SNAPSHOT, batch_names, file_list_name

OPEN_LICENSES = ("CC BY", "CC0")

# Cells a default CSV reader (pandas) treats as missing values.
MISSING_CELLS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
                 "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def is_missing_cell(cell: Column) -> Column:
    return cell.isNull() | cell.isin(list(MISSING_CELLS))


def batch_of_file_list(list_file: Column, snapshot: str = SNAPSHOT) -> Column:
    pattern = (r"^oa_comm_xml\.(PMC\d{3,}xxxxxx)\.baseline\." + snapshot.replace(".", r"\.")
               + r"\.filelist\.csv$")
    return F.regexp_extract(list_file, pattern, 1)


def license_filter(file_lists: DataFrame, allowed=OPEN_LICENSES) -> DataFrame:
    """File-list lines whose licence equals one of ``allowed`` exactly (case and spaces count)."""
    return file_lists.where(F.col("license").isin(list(allowed)))


def read_manifests(file_lists: DataFrame, start: int = 0, end: int = 10,
                   snapshot: str = SNAPSHOT) -> DataFrame:
    """(batch, seq, member) of each batch's baseline file list, present cells only."""
    names = [file_list_name(b, snapshot) for b in batch_names(start, end)]
    lines = file_lists.where(F.col("list_file").isin(names) if names else F.lit(False))
    lines = lines.where(~is_missing_cell(F.col("article_file")))
    return lines.select(batch_of_file_list(F.col("list_file"), snapshot).alias("batch"),
                        F.col("line_no").alias("seq"), F.col("article_file").alias("member"))


def license_summary(file_lists: DataFrame, allowed=OPEN_LICENSES) -> DataFrame:
    """Per (list_file, raw licence): lines, distinct articles, listed lines, allowed flag."""
    return (file_lists.groupBy("list_file", "license")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("accession_id").alias("articles"),
                 F.count_if(~is_missing_cell(F.col("article_file"))).alias("listed"))
            .withColumn("allowed", F.coalesce(F.col("license").isin(list(allowed)), F.lit(False))))


def read_file_list_csv(spark: SparkSession, paths) -> DataFrame:
    """Read file-list CSVs as (list_file, line_no, article_file).

    Only column 0 is kept; every cell is read as a string (no inference) so markers
    such as ``NA`` stay visible to ``is_missing_cell``.  ``line_no`` orders lines within
    a file (split start offset, then position in the split).
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
           .option("nullValue", "\u0000\u0000").option("emptyValue", "").csv(paths))
    first = raw.columns[0]
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"([^/]*)$", 1).alias("list_file"),
        (F.col("_metadata.file_block_start") * F.lit(1 << 20)
         + F.monotonically_increasing_id() % F.lit(1 << 33)).alias("line_no"),
        F.col(f"`{first}`").alias("article_file"))
