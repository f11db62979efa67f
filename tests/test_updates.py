"""Updates by incremental archives.  All articles and lists are made up for the tests."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables
from scicorpus.plans.build import build_readable_records_job
from scicorpus.plans.updates import (
    ARTICLE_UPDATES_SQL, article_updates_job, refresh_corpus_job, withdrawn_articles_job,
)

BASE = "oa_comm_xml.PMC001xxxxxx.baseline.2023-12-18"
DAYS = [f"oa_comm_xml.incr.2023-12-{day}" for day in (18, 19, 20)]


def write_tables(spark, folder, files, lines):
    members = [(f"{archive}.tar.gz", i, f"PMC001xxxxxx/{name}.xml",
                f"<article><body><p>{text}</p></body></article>".encode() if text else b"") for i, (archive, name, text) in enumerate(files)]
    (spark.createDataFrame(members, "archive string, position long, member string, content binary")
     .withColumn("member_bytes", F.octet_length("content").cast("long")).withColumn("modified", F.timestamp_seconds(F.lit(0)))
     .write.parquet(f"{folder}/oa_members.parquet"))
    lists = [(f"{archive}.filelist.csv", i, name and f"PMC001xxxxxx/{name}.xml", accession, licence, retracted)
             for i, (archive, name, accession, licence, retracted) in enumerate(lines)]
    spark.createDataFrame(lists, "list_file string, line_no long, article_file string, accession_id string, license string, "
                                 "retracted string").write.parquet(f"{folder}/oa_file_lists.parquet")


def test_article_updates_equal_sql(spark):
    for folder in ("sf0.01", "odd"):
        got = spark_rows(article_updates_job(spark, tables(folder)))
        assert got
        assert_same_rows(got, duckdb_rows(ARTICLE_UPDATES_SQL, tables(folder)))


def test_refresh_and_withdrawal(spark, tmp_path):
    old, same, new = "Old words here.", "Same words here.", "New words here."
    files = [(BASE, "a", old), (BASE, "b", same), (BASE, "c", old), (BASE, "d", old), (BASE, "e", old),
             (DAYS[0], "a", "Too early."), (DAYS[1], "a", "Middle words."), (DAYS[2], "a", new), (DAYS[1], "b", same),
             (DAYS[1], "c", new), (DAYS[2], "d", ""), (DAYS[2], "f", new)]
    lines = [(BASE, "a", "A", "CC BY", "no"), (BASE, "b", "B", "CC0", None), (BASE, "c", "C", "CC0", "no"),
             (BASE, "d", "D", "CC0", "no"), (BASE, "e", "E", "CC0", "no"), (BASE, None, "E", "CC0", "yes"),
             (DAYS[0], "a", "A", "CC0", "yes"), (DAYS[2], "a", "A", "CC0", "no"), (DAYS[1], "a", "A", "CC0", "yes"),
             (DAYS[1], "b", "B", "CC0", "no"), (DAYS[1], "c", "C", "cc by", "no"), (DAYS[2], "d", "D", None, "yes"),
             (DAYS[2], "f", "F", "CC0", "no"), (DAYS[2], "gone", "G", "CC0", "no")]
    folder = str(tmp_path)
    write_tables(spark, folder, files, lines)
    got = refresh_corpus_job(spark, folder, cap=70, out_dir=f"{folder}/out").orderBy("name").collect()
    assert [(r.name[0], r.archive, r.text, r.change) for r in got] == [
        ("a", f"{DAYS[2]}.tar.gz", new, "changed"), ("b", f"{DAYS[1]}.tar.gz", same, "unchanged"),
        ("c", f"{BASE}.tar.gz", old, "unchanged"), ("d", f"{BASE}.tar.gz", old, "unchanged"),
        ("e", f"{BASE}.tar.gz", old, "unchanged"), ("f", f"{DAYS[2]}.tar.gz", new, "added")]
    assert len(glob.glob(f"{folder}/out/runs/*/shards/**/*.jsonl", recursive=True)) == 3
    rejects = spark.read.parquet(glob.glob(f"{folder}/out/runs/*/rejects")[0])
    assert [(r.member, r.status) for r in rejects.collect()] == [("PMC001xxxxxx/gone.xml", "missing_file")]

    out = withdrawn_articles_job(spark, folder).orderBy("name").collect()
    assert [tuple(r) for r in out] == [
        ("PMC001xxxxxx", "c.json", "C", False, True, f"{DAYS[1]}.filelist.csv", 10),
        ("PMC001xxxxxx", "d.json", "D", True, True, f"{DAYS[2]}.filelist.csv", 11),
        ("PMC001xxxxxx", "e.json", "E", True, False, f"{BASE}.filelist.csv", 5)]


def test_refresh_keeps_the_baseline_records(spark):
    for folder in ("sf0.001", "odd"):
        base = {(r.batch, r.name): r.text for r in build_readable_records_job(spark, tables(folder)).collect()}
        now = {(r.batch, r.name): r for r in refresh_corpus_job(spark, tables(folder)).collect()}
        assert set(base) <= set(now)
        for key, r in now.items():
            assert r.change == ("added" if key not in base else "unchanged" if base[key] == r.text else "changed")
            assert r.change == "added" or ".incr." in r.archive or r.change == "unchanged"
