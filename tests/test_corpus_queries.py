"""Corpus-line jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute
from conftest import assert_same_rows, spark_rows, tables
from scicorpus.plans import corpus

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_and_parse(spark, folder):
    root = tables(folder)
    rows = brute.classified(root)
    got = spark_rows(corpus.validate_corpus_lines_job(spark, root))
    assert_same_rows(got, Counter((s, n, st, ex) for s, n, _, st, ex, _, _ in rows))
    parsed = spark_rows(corpus.parse_corpus_lines_job(spark, root))
    want = Counter((s, n, has, text, line) for s, n, line, st, _, has, text in rows if st != "malformed")
    assert_same_rows(parsed, want)
    kept = spark_rows(corpus.has_text_filter_job(spark, root))
    assert_same_rows(kept, Counter((s, n, t) for s, n, t in brute.has_text_rows(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_string_cleaning(spark, folder):
    root = tables(folder)
    texts = brute.string_texts(root)
    cases = [
        (corpus.linebreak_strip_job, brute.linebreak_strip),
        (corpus.bracket_scrub_job, brute.bracket_scrub),
        (corpus.leading_fragment_trim_job, brute.leading_fragment_trim),
    ]
    for job, fn in cases:
        assert_same_rows(spark_rows(job(spark, root)), Counter((s, n, fn(t)) for s, n, t in texts))
    cleaned = Counter((s, n, brute.clean_text(t), brute.clean_text(t) != t) for s, n, t in texts)
    assert_same_rows(spark_rows(corpus.clean_corpus_text_job(spark, root)), cleaned)


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_projection(spark, folder):
    root = tables(folder)
    want = Counter()
    for s, n, t in brute.string_texts(root):
        line = brute.encode_line(t)
        want[(s, n, line, len(line.encode("utf-8")))] += 1
    assert_same_rows(spark_rows(corpus.text_projection_job(spark, root)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_corpus_line_counts(spark, folder):
    root = tables(folder)
    statuses = ["ok", "empty_text", "null_text", "no_text", "not_string", "malformed"]
    per = defaultdict(lambda: [0] * 9)
    for s, n, line, st, ex, has, text in brute.classified(root):
        for key in (s, None):
            row = per[key]
            row[0] += 1
            row[1 + statuses.index(st)] += 1
            row[7] += len(text) if st in ("ok", "empty_text") else 0
            row[8] += len(line.encode("utf-8"))
    want = Counter((k, *v) for k, v in per.items())
    assert_same_rows(spark_rows(corpus.corpus_line_counts_job(spark, root)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_prefixes(spark, folder):
    root = tables(folder)
    lines, prefixes = Counter(), defaultdict(set)
    for s, n, t in brute.string_texts(root):
        lines[s] += 1
        prefixes[s].add(t[:128])
    got = {r["shard"]: r for r in corpus.approx_distinct_prefixes_job(spark, root).collect()}
    assert set(got) == set(lines)
    for shard, row in got.items():
        true = len(prefixes[shard])
        assert row["lines"] == lines[shard]
        assert abs(row["prefixes"] - true) <= (2 if true < 40 else 0.05 * true)
        assert row["est_pairs"] == row["prefixes"] * (row["prefixes"] - 1) // 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_combine_shards(spark, folder):
    root = tables(folder)
    ordered = sorted(brute.corpus_lines(root), key=lambda r: (*brute.batch_and_number(r[0]), r[1]))
    want = Counter((i, *brute.batch_and_number(s), n, line) for i, (s, n, line) in enumerate(ordered))
    assert_same_rows(spark_rows(corpus.combine_shards_job(spark, root)), want)


@pytest.mark.parametrize("cap", [49_900_000_000, 50_000, 3_000])
@pytest.mark.parametrize("folder", FOLDERS)
def test_shard_assign(spark, folder, cap):
    root = tables(folder)
    per_batch = defaultdict(list)
    for s, n, t in brute.string_texts(root):
        b, k = brute.batch_and_number(s)
        per_batch[b].append((k, n, s, len(brute.encode_line(t).encode("utf-8"))))
    want = Counter()
    for b, recs in per_batch.items():
        recs.sort()
        for (k, n, s, size), shard in zip(recs, brute.next_fit([r[3] for r in recs], cap)):
            want[(b, s, n, size, shard)] += 1
    assert_same_rows(spark_rows(corpus.shard_assign_job(spark, root, cap=cap)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_write_shards(spark, folder):
    root = tables(folder)
    cap = 50_000
    listing = corpus.write_shards_job(spark, root, cap=cap)
    assigned = corpus.shard_assign_job(spark, root, cap=cap).collect()
    per = defaultdict(lambda: [0, 0])
    for r in assigned:
        per[(r["batch"], r["new_shard"])][0] += 1
        per[(r["batch"], r["new_shard"])][1] += r["size"] + 1
    want = Counter((b, s, f"{b}_{s}.jsonl", v[0], v[1]) for (b, s), v in per.items())
    assert_same_rows(spark_rows(listing, ["batch", "new_shard", "file", "lines", "bytes"]), want)
