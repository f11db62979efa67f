"""Downloaded packages, from damaged archives to the deduplicated corpus.  All articles are made up."""

from __future__ import annotations

import glob
import gzip
import io
import os
import tarfile

import pytest

from conftest import tables
from scicorpus.plans.packages import archives_to_dedup_corpus_job
from scicorpus.sources.packages import archive_members, list_lines, unpack_packages

HEADER = "Article File,Article Citation,AccessionID,License,Retracted\n"


def article(text):
    return f"<article><front><article-meta/></front><body><p>{text}</p></body></article>".encode()


def archive(files):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        tar.addfile(tarfile.TarInfo("PMC001xxxxxx"))
        for name, content in files:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            tar.addfile(entry, io.BytesIO(content))
    return out.getvalue()


def listing(*lines):
    return (HEADER + "".join(f"{line}\n" for line in lines)).encode()


def test_damaged_archives_are_errors():
    whole = archive([(f"a{i}.xml", os.urandom(3000)) for i in range(5)])
    assert [name for _, name, _ in archive_members(whole)] == ["PMC001xxxxxx"] + [f"a{i}.xml" for i in range(5)]
    tar = bytearray(gzip.decompress(whole))
    tar[512 + 3584 + 10] ^= 255  # the second file's header
    for damaged in (whole[:-40], whole[:2000], b"", b"no archive", whole[:-8] + b"\0" * 8, gzip.compress(bytes(tar)),
                    gzip.compress(gzip.decompress(whole)[:6000])):
        with pytest.raises((OSError, EOFError, tarfile.TarError, ValueError)):
            list(archive_members(damaged))


def test_file_lists_follow_csv_quoting():
    got = list(list_lines(listing('a.xml,"J. ""x"", 1\n2",PMC1,CC BY,no', "", "b.xml,c")))
    assert got == [(0, "a.xml", "PMC1", "CC BY", "no"), (1, "b.xml", None, None, None)]
    for bad in (b"", b"a,b\n", HEADER.encode() + b"\xff\n", HEADER.encode() + b'"open'):
        with pytest.raises(ValueError if bad[-4:] != b"open" else Exception):
            list(list_lines(bad))


def test_one_damaged_package_leaves_the_others(spark, tmp_path):
    good = archive([("PMC001xxxxxx/a.xml", article("Old text.")), ("PMC001xxxxxx/a.xml", article("Cells grow in culture.")),
                    ("PMC001xxxxxx/b.xml", article("Cells grow in cultures.")), ("PMC001xxxxxx/c.xml", b""),
                    ("PMC001xxxxxx/d.xml", article("Unlicensed words."))])
    lines = listing("PMC001xxxxxx/a.xml,,PMC1,CC BY,no", "PMC001xxxxxx/b.xml,,PMC2,CC0,no", "PMC001xxxxxx/c.xml,,PMC3,CC0,no",
                    "PMC001xxxxxx/d.xml,,PMC4,CC BY-NC,no", "NA,,PMC5,CC0,no", "PMC001xxxxxx/gone.xml,,PMC6,CC0,no")
    name = "oa_comm_xml.PMC001xxxxxx.baseline.2023-12-18.tar.gz"
    rows = [(1, name, good, lines), (2, name, good[:-20], lines), (3, name, good, b"\xff"), (4, name, None, None),
            (5, "oa_comm_xml.incr.2023-12-19.tar.gz", good, lines), (6, name, good, lines)]
    schema = "package_id long, archive string, archive_bytes binary, list_bytes binary"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/oa_packages.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    out = f"{folder}/out"
    got = archives_to_dedup_corpus_job(spark, folder, k=1, out_dir=out).orderBy("package_id", "name").collect()
    assert [(r.package_id, r.batch, r.name, r.member, r.text, r.is_duplicate) for r in got] == [
        (p, "PMC001xxxxxx", f"{n}.json", f"PMC001xxxxxx/{n}.xml", text, (p, n) != (1, "a"))
        for p in (1, 6) for n, text in (("a", "Cells grow in culture."), ("b", "Cells grow in cultures."))]
    own = glob.glob(f"{out}/runs/*")[0]
    assert sorted(map(tuple, spark.read.parquet(f"{own}/failures").select("package_id", "part").collect())) == [
        (2, "archive"), (3, "list"), (4, "list")]
    rejects = spark.read.parquet(f"{own}/rejects").where("package_id = 1").select("member", "status").collect()
    assert sorted(map(tuple, rejects)) == [("PMC001xxxxxx/c.xml", "empty_file"), ("PMC001xxxxxx/gone.xml", "missing_file")]
    assert [tuple(r) for r in spark.read.parquet(f"{own}/logs").collect()] == [(0, 4, 3)]
    shard, = glob.glob(f"{own}/shards/**/*.jsonl", recursive=True)
    survivor, = glob.glob(f"{own}/survivors/**/*.jsonl", recursive=True)
    assert (os.path.basename(shard), len(open(shard).readlines())) == ("PMC001xxxxxx_0.jsonl", 4)
    assert (os.path.basename(survivor), open(survivor).read()) == ("dedup_0000.jsonl", '{"text": "Cells grow in culture."}\n')
    assert archives_to_dedup_corpus_job(spark, folder, 4, 3).count() == 0


def test_given_packages(spark, tmp_path):
    for folder in ("odd", "sf0.01"):
        got = archives_to_dedup_corpus_job(spark, tables(folder)).collect()
        assert got
        assert len({(r.package_id, r.name) for r in got}) == len(got)
        kept = [r.text for r in got if not r.is_duplicate]
        assert len(set(kept)) == len(kept)
    packages = spark.read.parquet(tables("odd") + "/oa_packages.parquet")
    assert unpack_packages(packages, str(tmp_path / "unpacked"))[2].count() == 0
