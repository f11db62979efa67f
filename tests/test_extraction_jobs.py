"""Each extraction job on small made-up articles with hand-traced results."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from scicorpus.operators.alignment import compare_words
from scicorpus.plans import build
from scicorpus.plans.common import JobRun

ARTICLE = "<article><front><article-meta><abstract>{}</abstract></article-meta></front><body>{}</body></article>"
NESTED = "<p>Seen <b>in <xref>1</xref> early</b> and later work (<xref>1</xref>).</p>"
CASES = [
    ("<p>One.</p><p>Two.</p>", "One.Two."),
    ("<sec><title>Intro</title><p>Text.</p></sec>", "Text."),
    ("<p>New\nline.</p>", "Newline."),
    ("<p>The <italic>BRCA1</italic> gene.</p>", "BRCA1 gene.The"),
    ("<p>The <italic>x</italic> gene.</p>", ""),
    ("<p>Cells grow [<xref>1</xref>] quickly in culture.</p>", "Cells grow  quickly"),
    ("<p>Day 1 cells grew [<xref>1</xref>] well.</p>", "Day 1 cells grew ["),
    ("<p>Range (<xref>2</xref>] is open.</p>", "Range ("),
    ("<p>Shown in <xref>Table 1</xref></p>", "Shown in Table 1"),
    ("<p>Alpha<!--Note--> beta.</p>", "Note beta.Alpha"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("articles"))
    rows = [("a.tar.gz", i, f"m{i}.xml", ARTICLE.format("", body).encode()) for i, (body, _) in enumerate(CASES)]
    rows += [("a.tar.gz", 100, "bad.xml", b"\xff"), ("a.tar.gz", 101, "empty.xml", b"")]
    spark.createDataFrame(rows, "archive string, position long, member string, content binary").write.parquet(f"{path}/oa_members.parquet")
    return path


def test_jobs_give_the_traced_results(spark, folder):
    def column(job, name):
        return [r[name] for r in job(spark, folder).orderBy("position").collect()]

    assert column(build.section_extract_job, "body_xml") == [f"<body>{body}</body>" for body, _ in CASES]
    assert column(build.article_text_job, "text") == [text for _, text in CASES]
    assert column(build.citation_strip_job, "body_xml")[5:7] == [
        "<body><p>Cells grow  quickly </p></body>", "<body><p>Day 1 cells grew [</p></body>"]
    assert column(build.element_prune_job, "body_xml")[:2] == ["<body><p>One.</p><p>Two.</p></body>", "<body><sec><p>Text.</p></sec></body>"]
    assert column(build.text_flatten_job, "body")[3:5] == ["BRCA1 gene.The ", "x gene.The "]


def test_words_are_lost_moved_or_added(spark, folder):
    assert compare_words("a b c d e f", "a d e b c x") == (6, 6, 1, 2, 1, 1)
    assert compare_words("a a b", "b a") == (3, 2, 1, 1, 0, 1)
    assert compare_words("one two three four", "four") == (4, 1, 3, 0, 0, 3)
    assert compare_words("", "") == (0,) * 6
    rows = {r.member: tuple(r)[3:8] for r in build.extraction_loss_job(spark, folder).collect()}
    assert len(rows) == len(CASES)
    assert rows["m1.xml"] == (2, 1, 1, 0, 0)  # the title is lost
    assert rows["m3.xml"] == (3, 3, 0, 1, 0)  # an inline tag moves a word
    assert rows["m2.xml"] == (2, 1, 2, 0, 1)  # a line break joins two words


def test_long_texts_reach_python_in_small_batches(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit, None)

    @F.pandas_udf("long")
    def rows_at_once(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    run = JobRun(spark, "small_batches")
    texts = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))
    sizes = run.finish(texts.select(rows_at_once("text").alias("rows")))
    assert sizes.count() == 1000
    assert sizes.agg(F.max("rows")).first()[0] <= 250
    # the caller's session is as it was
    assert spark.conf.get(limit, None) == before
