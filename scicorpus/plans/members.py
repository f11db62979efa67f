"""Jobs over archive members and file lists (tables ``oa_members``, ``oa_file_lists``).

Every job takes (spark, tables folder) plus the batch range; the defaults select the
eleven baseline batches 0-10 of the 2023-12-18 snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import selection as S
from ..sources import archives as A
from ..sources import manifests as M
from ..sources.tables import read_table
from .common import JobRun


def _members(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "oa_members")


def _lists(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "oa_file_lists")


def select_archives_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Baseline archives of the inclusive batch range that exist in the input."""
    return A.select_archives(_members(spark, tables), start, end)


def expand_archives_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """One row per entry of the selected baseline archives, bytes untouched."""
    return A.expand_archives(_members(spark, tables), start, end)


def decode_members_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct archive entry decoded as strict UTF-8 text, or flagged empty/error."""
    return A.decode_members(_members(spark, tables))


def read_manifests_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Each batch's file list: first column, missing cells dropped, order and repeats kept."""
    return M.read_manifests(_lists(spark, tables), start, end)


def license_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """File-list lines licensed exactly CC BY or CC0."""
    return M.license_filter(_lists(spark, tables)).select(
        "list_file", "line_no", "article_file", "accession_id", "license")


def license_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, articles and listed lines per file list and raw licence value."""
    return M.license_summary(_lists(spark, tables))


def manifest_join_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Manifest lines matched to the member of their batch's baseline archive."""
    manifest = M.read_manifests(_lists(spark, tables), start, end)
    return S.manifest_join(manifest, _members(spark, tables), start, end)


def _status(spark: SparkSession, tables: str, start: int, end: int) -> DataFrame:
    manifest = M.read_manifests(_lists(spark, tables), start, end)
    return S.listed_member_status(manifest, S.member_lookup(_members(spark, tables), start, end))


def listed_member_status_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """Status of every manifest line; the non-readable ones are written as rejects."""
    run = JobRun(spark, "listed_member_status", out_dir)
    result = run.finish(_status(spark, tables, start, end), "status")
    result.where(F.col("status") != "readable").write.mode("overwrite").parquet(run.path("rejects"))
    return result


def unlisted_members_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Baseline entries that no manifest line of their batch names."""
    manifest = M.read_manifests(_lists(spark, tables), start, end)
    return S.unlisted_members(manifest, _members(spark, tables), start, end)


def latest_per_name_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """One readable line per (batch, output name), the last listed one."""
    status = _status(spark, tables, start, end)
    return S.latest_per_name(status.where(F.col("status") == "readable"))


def name_collisions_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Output names shared by several readable lines of a batch (all but the last are lost)."""
    status = _status(spark, tables, start, end)
    return S.name_collisions(status.where(F.col("status") == "readable"))


def batch_member_counts_job(spark: SparkSession, tables: str, start: int = 0, end: int = 10) -> DataFrame:
    """Per batch and in total: listed, missing, empty, error, readable, names, archive entries."""
    return S.batch_member_counts(_lists(spark, tables), _members(spark, tables), start, end)
