"""Hand-traced cases and properties of the building blocks, on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from scicorpus.functions import text as T
from scicorpus.functions.jsonl import classify_line, encode_text_line
from scicorpus.operators import extraction as X
from scicorpus.operators.ordering import dense_rank_within, next_fit_shards, next_fit_shards_from


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["o"] for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_linebreak_strip_cases(spark):
    assert _apply(spark, T.linebreak_strip, [" a\r\nb c\td\xa0", "x　"]) == ["abc\td", "x"]


def test_bracket_scrub_cases(spark):
    gone = ["A ( ) b", "A (\xa0) b", "A (n = 1,200) b", "A (Fig. 2) b", "A (normal) b"]
    kept = ["A (fig. 2) b", "A (DNA) b", "A (open, never closed"]
    assert _apply(spark, T.bracket_scrub, gone) == ["A  b"] * len(gone)
    assert _apply(spark, T.bracket_scrub, kept) == kept
    assert _apply(spark, T.bracket_scrub, ["A [1; 2] b [3]", "A (b (c, d) e) f", "A ([]) b"]) == [
        "A  b [3]", "A  e) f", "A () b"]


def test_leading_fragment_trim_cases(spark):
    ins = ["  Good start.", "12 mice. 3 died. Rest lived.", "mRNA rose. It fell.", "e.g. Éclair",
           "no capital at all", "end.\nNext line", "日本語です。", ""]
    outs = ["Good start.", "Rest lived.", "It fell.", "Éclair", "", "", "", ""]
    assert _apply(spark, T.leading_fragment_trim, ins) == outs


def test_cleaning_matches_python_on_random_text(spark):
    rng = random.Random(7)
    alphabet = list("abcAB .,;()[]\n\r\t\xa0élFigal") + [" ", "\x85", "　"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    got = _apply(spark, T.clean_text, texts)
    assert got == [brute.clean_text(t) for t in texts]


def test_line_size_matches_encoding(spark):
    # made-up strings covering every escape class
    texts = ["abc", "é", "😀", 'q"b\\', "\x7f", "\x00\x01\x1f", "\n\r\t\b\f", "mixed é😀\x7f\x0b", ""]
    sizes = _apply(spark, T.json_line_size, texts)
    assert sizes == [len(encode_text_line(t).encode()) for t in texts]
    assert [len(encode_text_line(t)) for t in ["abc", "é", "😀"]] == [15, 18, 24]
    assert encode_text_line("\x7f") == '{"text": "\x7f"}'
    assert encode_text_line("\\u007f") == '{"text": "\\\\u007f"}'
    assert [encode_text_line(t) for t in texts] == [brute.encode_line(t) for t in texts]


def test_json_line_statuses():
    # made-up lines, one per status and edge
    cases = {
        '{"text": "a"}': ("ok", 0), '{"text": ""}': ("empty_text", 0), '{"text": null}': ("null_text", 0),
        '{"a": 1}': ("no_text", 1), '{"text": 3, "x": 1}': ("not_string", 1), '{"Text": "a"}': ("no_text", 1),
        '{"text": NaN}': ("malformed", None), '{"text": "a"} x': ("malformed", None), "[1]": ("malformed", None),
        "": ("malformed", None), "   ": ("malformed", None), "{'text': 'a'}": ("malformed", None),
        ' {"text": "a", "text": null} ': ("null_text", 0), '{"text": "\\u00e9"}': ("ok", 0),
        '{"text": "a", "filepath": "p"}': ("ok", 1), '{"text": "a"': ("malformed", None),
    }
    for line, (status, extra) in cases.items():
        got = classify_line(line)
        assert (got[0], got[1]) == (status, extra), line
    assert classify_line('{"text": "\\u00e9"}')[3] == "é"
    assert classify_line('{"text": "\\ud83d\\ude00"}')[3] == "😀"


DEDUP_CASES = [
    (["aaaa", "aabb"], [False, True]),
    (["aaaa", "abbb"], [False, False]),
    (["aaaa", "aabb", "bbbb"], [False, True, False]),
    (["aabb", "aaaa", "bbbb"], [False, True, True]),
    (["abcd", "ABCD"], [False, False]),
    (["ééaa", "eeaa"], [False, True]),
    (["x" * 128 + "one", "x" * 128 + "two"], [False, True]),
    (["", "", "a", None, None], [False, True, False, False, True]),
]


@pytest.mark.parametrize("cap", [100, 1000, 5000])
def test_next_fit_is_exact_across_many_segments(spark, tmp_path, cap):
    rng = random.Random(cap)
    rows = []
    for g in ["g1", "g2", "g3"]:
        for i in range(500):
            rows.append((g, i * 3, rng.choice([rng.randint(1, 60), rng.randint(1, 400), cap + 5])))
    df = spark.createDataFrame(rows, "g string, o long, size long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r["g"], r["o"]): r["shard"]
               for r in next_fit_shards(df, "g", ["o"], "size", cap, "shard", str(tmp_path / "nf")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in ["g1", "g2", "g3"]:
        items = sorted((o, s) for gg, o, s in rows if gg == g)
        for (o, _), shard in zip(items, brute.next_fit([s for _, s in items], cap)):
            assert got[(g, o)] == shard


def test_next_fit_continues_from_a_carried_state(spark, tmp_path):
    """Packing in three consecutive parts, each from the end state of the previous one."""
    cap = 700
    rng = random.Random(5)
    rows = [(g, i, rng.choice([rng.randint(1, 90), rng.randint(1, 500), cap + 3]))
            for g in ["g1", "g2"] for i in range(300)]
    got, state = {}, None
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        for n, (lo, hi) in enumerate([(0, 40), (40, 41), (41, 300)]):
            part = spark.createDataFrame([r for r in rows if lo <= r[1] < hi], "g string, o long, size long")
            packed, ends = next_fit_shards_from(part, "g", ["o"], "size", cap, "shard", str(tmp_path / f"nf{n}"),
                                                state)
            got.update({(r["g"], r["o"]): r["shard"] for r in packed.collect()})
            state = spark.createDataFrame(ends.collect(), "g string, total double, shard long")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in ["g1", "g2"]:
        items = sorted((o, s) for gg, o, s in rows if gg == g)
        assert [got[(g, o)] for o, _ in items] == brute.next_fit([s for _, s in items], cap)


def test_next_fit_fixtures(spark, tmp_path):
    cases = [(100, [50, 50, 13], [0, 0, 1]), (100, [60, 60, 60], [0, 1, 2]), (100, [150, 20], [1, 2])]
    for k, (cap, sizes, want) in enumerate(cases):
        df = spark.createDataFrame([("b", i, s) for i, s in enumerate(sizes)], "g string, o long, size long")
        out = next_fit_shards(df, "g", ["o"], "size", cap, "shard", str(tmp_path / f"c{k}"))
        assert [r["shard"] for r in out.orderBy("o").collect()] == want


def test_dense_rank_within_groups(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.choice("xyz"), rng.randint(0, 10**9)) for _ in range(2000)]
    rows = list({(g, o): None for g, o in rows})
    df = spark.createDataFrame(rows, "g string, o long")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r["g"], r["o"]): r["rank"]
               for r in dense_rank_within(df, ["g"], ["o"], "rank", str(tmp_path / "r")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in "xyz":
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            assert got[(g, o)] == i


def _article(body, abstract=""):
    return (f"<article><front><article-meta><abstract>{abstract}</abstract></article-meta></front>"
            f"<body>{body}</body></article>")


EXTRACTION_CASES = [
    ("<p>One.</p><p>Two.</p>", "One.Two.", "One. Two."),
    ("<sec><title>Intro</title><p>Text.</p></sec>", "Text.", "Intro\n Text."),
    ("<p>New\nline.</p>", "Newline.", "New\nline."),
    ("<p>The <italic>BRCA1</italic> gene.</p>", "BRCA1 gene.The", "The BRCA1 gene."),
    ("<p>The <italic>x</italic> gene.</p>", "", "The x gene."),
    ("<p>Let <inline-formula>x</inline-formula> be small.</p>", "Let", "Let  be small."),
    ("<p>Cells grow [<xref>1</xref>] quickly in culture.</p>", "Cells grow  quickly", "Cells grow  quickly in culture."),
    ("<p>Known [<xref>1</xref>,<xref>2</xref>] fact here.</p>", "Known ,2 fact h", "Known  fact here."),
    ("<p>Day 1 cells grew [<xref>1</xref>] well.</p>", "Day 1 cells grew [", "Day 1 cells grew  well."),
    ("<p>Range (<xref>2</xref>] is open.</p>", "Range (", "Range (] is open."),
    ("<p>See <xref>Table 1</xref> for details.</p>", "See", "See  for details."),
    ("<p>Shown in <xref>Table 1</xref></p>", "Shown in Table 1", "Shown in"),
    ("<p>Alpha<!--Note--> beta.</p>", "Note beta.Alpha", "Alpha beta."),
]


def test_extraction_fixtures(spark):
    rows = [(i, _article(body)) for i, (body, _, _) in enumerate(EXTRACTION_CASES)]
    rows.append((len(rows), "<article><front><article-meta><abstract><p>One.</p></abstract>"
                            "<abstract><p>Two.</p></abstract></article-meta></front>"
                            "<body><p>Three.</p></body></article>"))
    rows.append((len(rows), "<article><body><p>Unclosed</body>"))
    df = spark.createDataFrame(rows, "i int, xml string")
    built = [r["text"] for r in X.article_text(df).orderBy("i").collect()]
    readable = [r["text"] for r in X.readable_text(df).orderBy("i").collect()]
    assert built[:-2] == [c[1] for c in EXTRACTION_CASES]
    assert readable[:-2] == [c[2] for c in EXTRACTION_CASES]
    assert built[-2] == "One. Two. Three."
    assert readable[-1] is None


def _openings(count: int, seed: int) -> list[str]:
    """Made-up openings: random words, and a copy with some characters changed for every tenth."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 11))) for _ in range(300)]
    texts = []
    for i in range(count):
        text = " ".join(rng.choice(words) for _ in range(40))[:rng.choice([128, 128, 128, 90, 30])]
        if i % 10 == 9:
            near = list(texts[rng.randrange(len(texts))])
            for _ in range(rng.randint(1, 50)):
                near[rng.randrange(len(near))] = rng.choice("xyz")
            text = "".join(near[rng.randint(0, 9):])
        texts.append(text)
    return texts
