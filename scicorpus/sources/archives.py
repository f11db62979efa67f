"""Archive members: selection of baseline archives, expansion and decoding.

The corpus build reads one baseline archive per batch,
``oa_comm_xml.PMC{nnn}xxxxxx.baseline.<snapshot>.tar.gz``; incremental archives
(``oa_comm_xml.incr.<date>.tar.gz``) are never part of a batch.

Members arrive either already expanded, as rows ``(archive, position, member, content)``
of the ``oa_members`` table, or as the archives themselves (``read_tar_archives``), which
are streamed member by member inside tasks without unpacking to disk.
"""

from __future__ import annotations

from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT = "2023-12-18"
ARCHIVE_PREFIX = "oa_comm_xml."


def batch_name(n: int) -> str:
    """Batch n: 'PMC' + n zero-padded to at least three digits + 'xxxxxx'."""
    return f"PMC{n:03d}xxxxxx"


def batch_names(start: int = 0, end: int = 10) -> list[str]:
    """Names of the inclusive batch range; empty when start > end."""
    return [batch_name(n) for n in range(start, end + 1)]


def archive_name(batch: str, snapshot: str = SNAPSHOT) -> str:
    return f"{ARCHIVE_PREFIX}{batch}.baseline.{snapshot}.tar.gz"


def file_list_name(batch: str, snapshot: str = SNAPSHOT) -> str:
    return f"{ARCHIVE_PREFIX}{batch}.baseline.{snapshot}.filelist.csv"


def batch_of_archive(archive: Column, snapshot: str = SNAPSHOT) -> Column:
    """The batch name inside a baseline archive name ('' for any other name)."""
    pattern = r"^oa_comm_xml\.(PMC\d{3,}xxxxxx)\.baseline\." + snapshot.replace(".", r"\.") + r"\.tar\.gz$"
    return F.regexp_extract(archive, pattern, 1)


def select_archives(members: DataFrame, start: int = 0, end: int = 10,
                    snapshot: str = SNAPSHOT) -> DataFrame:
    """Distinct baseline archive names of the batch range, with their batch."""
    names = [archive_name(b, snapshot) for b in batch_names(start, end)]
    if not names:
        return members.sparkSession.createDataFrame([], "archive string, batch string")
    found = members.select("archive").where(F.col("archive").isin(names)).distinct()
    return found.select("archive", batch_of_archive(F.col("archive"), snapshot).alias("batch"))


def baseline_members(members: DataFrame, start: int = 0, end: int = 10,
                     snapshot: str = SNAPSHOT) -> DataFrame:
    """Members of the selected baseline archives with their batch (whole-row copies kept).

    The archive-name filter is a plain ``isin`` on a column, so it reaches the Parquet
    scan as a pushed-down predicate.
    """
    names = [archive_name(b, snapshot) for b in batch_names(start, end)]
    return (members.where(F.col("archive").isin(names) if names else F.lit(False))
            .withColumn("batch", batch_of_archive(F.col("archive"), snapshot)))


def distinct_entries(members: DataFrame) -> DataFrame:
    """One row per archive entry: rows equal in (archive, position) are copies."""
    return members.dropDuplicates(["archive", "position"])


def expand_archives(members: DataFrame, start: int = 0, end: int = 10,
                    snapshot: str = SNAPSHOT) -> DataFrame:
    """(batch, position, member, content) of every entry of the selected baseline archives."""
    base = distinct_entries(baseline_members(members, start, end, snapshot))
    return base.select("batch", "position", "member", "content")


def decode_status(content: Column) -> Column:
    """'empty_file', 'error' (not strict UTF-8) or 'ok'."""
    as_text = content.cast("string")
    return (F.when(F.octet_length(content) == 0, F.lit("empty_file"))
            .when(~F.call_function("is_valid_utf8", as_text), F.lit("error"))
            .otherwise(F.lit("ok")))


def decoded_text(content: Column) -> Column:
    """Content as text the way a text-mode open reads it: CR LF and lone CR become LF."""
    return F.regexp_replace(content.cast("string"), "\r\n?", "\n")


def decode_members(members: DataFrame) -> DataFrame:
    """(archive, position, member, status, xml) for every distinct archive entry."""
    entries = distinct_entries(members.select("archive", "position", "member", "content"))
    status = decode_status(F.col("content"))
    return entries.select("archive", "position", "member", status.alias("status"),
                          F.when(status == "ok", decoded_text(F.col("content"))).alias("xml"))


# ---------------------------------------------------------------------------------------
# Reading real archives


def _tar_members(paths: pd.Series):
    import tarfile

    import pyarrow.fs as pafs

    for path in paths:
        fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
        name = path.rsplit("/", 1)[-1]
        with fs.open_input_stream(inner, compression=None) as raw, tarfile.open(fileobj=raw, mode="r|gz") as tar:
            for position, info in enumerate(tar):
                if not info.isfile():
                    continue
                handle = tar.extractfile(info)
                data = handle.read() if handle is not None else b""
                yield (name, position, info.name, data, int(info.size),
                       pd.Timestamp(info.mtime, unit="s", tz="UTC"))


def read_tar_archives(spark: SparkSession, paths: list[str], batch_rows: int = 256) -> DataFrame:
    """Expand gzip tar archives into (archive, position, member, content, member_bytes, modified).

    Only the archive paths are distributed (one per task); each task streams its archive
    sequentially (gzip cannot be split) and yields members in Arrow batches of
    ``batch_rows``, so an archive is never unpacked to disk or held whole in memory.
    """
    schema = ("archive string, position long, member string, content binary, "
              "member_bytes long, modified timestamp")

    def expand(batches):
        for pdf in batches:
            buf = []
            for row in _tar_members(pdf["path"]):
                buf.append(row)
                if len(buf) >= batch_rows:
                    yield pd.DataFrame(buf, columns=["archive", "position", "member", "content",
                                                     "member_bytes", "modified"])
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=["archive", "position", "member", "content",
                                                 "member_bytes", "modified"])

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    return listing.repartition(max(1, len(paths))).mapInPandas(expand, schema)


def read_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loose XML files below ``folder`` as (member, status, xml), one row per file.

    ``member`` is the path relative to ``folder``; status and text are those of ``decode_members``.
    Spark's sources skip files without bytes, so the files found are joined to their contents.
    """
    base = folder.rstrip("/")
    contents = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(base)
    listing = spark.createDataFrame([(unquote(path),) for path in contents.inputFiles()], "path string")
    # the listing writes file:///a where the scan writes file:/a
    listing, contents = (df.withColumn("path", F.regexp_replace("path", "^([^:/]+):/+", "$1:/")) for df in (listing, contents))
    content = F.coalesce("content", F.lit(b""))
    status = decode_status(content)
    member = F.regexp_replace("path", r"^.*?" + _escape_regex(base.split("://")[-1].lstrip("/")) + "/", "")
    return (listing.join(contents.select("path", "content"), "path", "left")
            .select(member.alias("member"), status.alias("status"), F.when(status == "ok", decoded_text(content)).alias("xml")))


def _escape_regex(text: str) -> str:
    import re

    return re.escape(text)
