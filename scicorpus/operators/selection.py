"""Selecting archive members by manifest.

A manifest line names a member path of its batch's baseline archive.  If the archive
holds that path at several positions the highest wins (a later file overwrites an
earlier one when unpacked).  A listed line is then ``missing_file``, ``empty_file``,
``error`` (not strict UTF-8) or ``readable``.

Status work never moves member bytes: the lookup table carries only (batch, member,
position, is_empty, is_valid), computed map-side while scanning.  Content is fetched
afterwards only for the positions that are needed, by a semi-join that adaptive
execution can broadcast when the needed side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.archives import (SNAPSHOT, baseline_members, batch_names, decode_status,
                                file_list_name)
from ..sources.manifests import batch_of_file_list, read_manifests


def output_name(member) -> F.Column:
    """Staged record name: base name with every '.xml' replaced by '.json'."""
    col = F.col(member) if isinstance(member, str) else member
    return F.replace(F.substring_index(col, "/", -1), F.lit(".xml"), F.lit(".json"))


def winning_entries(entries: DataFrame) -> DataFrame:
    """(batch, member, position, status) of the last entry under each path.

    ``entries`` has ``batch, position, member, content``; ``batch`` names the archive they are in.
    """
    narrow = entries.select("batch", "member", "position", decode_status(F.col("content")).alias("_st"))
    best = narrow.groupBy("batch", "member").agg(F.max_by(F.struct("position", "_st"), "position").alias("_w"))
    return best.select("batch", "member", F.col("_w.position").alias("position"), F.col("_w._st").alias("_st"))


def member_lookup(members: DataFrame, start: int = 0, end: int = 10, snapshot: str = SNAPSHOT) -> DataFrame:
    """(batch, member, position, status) of the winning entry of each baseline path."""
    return winning_entries(baseline_members(members, start, end, snapshot))


def listed_member_status(manifest: DataFrame, lookup: DataFrame) -> DataFrame:
    """(batch, seq, member, status, position) for every manifest line."""
    joined = manifest.join(lookup, ["batch", "member"], "left")
    status = (F.when(F.col("position").isNull(), F.lit("missing_file"))
              .when(F.col("_st") == "empty_file", F.lit("empty_file"))
              .when(F.col("_st") == "error", F.lit("error"))
              .otherwise(F.lit("readable")))
    return joined.select("batch", "seq", "member", status.alias("status"), "position")


def entry_content(entries: DataFrame, needed: DataFrame) -> DataFrame:
    """(batch, position, content) for the distinct (batch, position) keys of ``needed``."""
    keys = needed.select("batch", "position").distinct()
    return (entries.select("batch", "position", "content").join(keys, ["batch", "position"], "left_semi")
            .dropDuplicates(["batch", "position"]))


def fetch_content(members: DataFrame, needed: DataFrame, start: int = 0, end: int = 10,
                  snapshot: str = SNAPSHOT) -> DataFrame:
    """``entry_content`` of the selected baseline archives."""
    return entry_content(baseline_members(members, start, end, snapshot), needed)


def manifest_join(manifest: DataFrame, members: DataFrame, start: int = 0, end: int = 10,
                  snapshot: str = SNAPSHOT) -> DataFrame:
    """(batch, seq, member, position, content) for manifest lines whose path is in the archive."""
    lookup = member_lookup(members, start, end, snapshot)
    matched = manifest.join(lookup.select("batch", "member", "position"), ["batch", "member"])
    content = fetch_content(members, matched, start, end, snapshot)
    return matched.join(content, ["batch", "position"]).select("batch", "seq", "member", "position", "content")


def unlisted_members(manifest: DataFrame, members: DataFrame, start: int = 0, end: int = 10,
                     snapshot: str = SNAPSHOT) -> DataFrame:
    """Distinct baseline entries whose path no manifest line of the batch names exactly."""
    entries = (baseline_members(members, start, end, snapshot)
               .select("batch", "archive", "position", "member", "member_bytes")
               .dropDuplicates(["archive", "position"]))
    return (entries.join(manifest.select("batch", "member"), ["batch", "member"], "left_anti")
            .select("batch", "position", "member", "member_bytes"))


def latest_per_name(readable: DataFrame) -> DataFrame:
    """One row per (batch, output name): the readable line with the greatest seq."""
    named = readable.withColumn("name", output_name("member"))
    best = named.groupBy("batch", "name").agg(F.max_by(F.struct("seq", "member", "position"), "seq").alias("_w"))
    return best.select("batch", "name", "_w.seq", "_w.member", "_w.position")


def name_collisions(readable: DataFrame) -> DataFrame:
    """Output names that two or more readable lines of a batch map to."""
    named = readable.withColumn("name", output_name("member"))
    grouped = named.groupBy("batch", "name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set("member")).alias("members"),
        F.max("seq").alias("kept_seq"))
    return grouped.where(F.col("lines") >= 2)


def batch_member_counts(file_lists: DataFrame, members: DataFrame, start: int = 0, end: int = 10,
                        snapshot: str = SNAPSHOT) -> DataFrame:
    """Per batch (and in total, batch null): listed, status counts, names, archive entries."""
    manifest = read_manifests(file_lists, start, end, snapshot)
    status = listed_member_status(manifest, member_lookup(members, start, end, snapshot))
    per_status = status.groupBy("batch").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("status") == "missing_file").alias("missing"),
        F.count_if(F.col("status") == "empty_file").alias("empty"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.count_if(F.col("status") == "readable").alias("readable"))
    names = latest_per_name(status.where(F.col("status") == "readable")).groupBy("batch").agg(
        F.count(F.lit(1)).alias("names"))
    base = baseline_members(members, start, end, snapshot)
    entries = base.select("batch", "archive", "position").groupBy("batch").agg(
        F.count_distinct("archive", "position").alias("members"))
    list_names = [file_list_name(b, snapshot) for b in batch_names(start, end)]
    lists = (file_lists.where(F.col("list_file").isin(list_names) if list_names else F.lit(False))
             .select(batch_of_file_list(F.col("list_file"), snapshot).alias("batch")).distinct())
    batches = lists.unionByName(base.select("batch").distinct()).distinct()
    rows = (batches.join(per_status, "batch", "left").join(names, "batch", "left").join(entries, "batch", "left"))
    cols = ["listed", "missing", "empty", "error", "readable", "names", "members"]
    rows = rows.select("batch", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    total = rows.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]).select(
        F.lit(None).cast("string").alias("batch"), *cols)
    return rows.unionByName(total)
