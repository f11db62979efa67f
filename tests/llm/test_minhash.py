"""Near-duplicates by shingles against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from scicorpus.llm import minhash
from scicorpus.llm.minhash import near_duplicates


def by_brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ")
        found = [w for w in found.split(" ") if w]
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[top(i)] = min(doc_id, first.get(top(i), doc_id))
    return sorted((rows[i][0], len(sets[i]), first[top(i)], rows[i][0] == first[top(i)]) for i in range(len(rows)))


def edited(r, words, times):
    words = list(words)
    for _ in range(times):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(11)
    texts = [None, "", " \n", "One", "one", "two words", "Two\twords", "three words here", "É a b c", "é a b c"]
    for size in (30, 200, 200, 900):
        base = [f"w{r.randrange(3000)}" for _ in range(size)]
        texts += [" ".join(base)] * 3 + [edited(r, base, r.randint(1, size // 25)) for _ in range(25)]
    base = [f"w{r.randrange(3000)}" for _ in range(300)]
    texts += [edited(r, base, 5) for _ in range(150)]  # like the original, which is missing, and less like each other
    ids = list(range(len(texts)))
    r.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 85, 256), (3, 85, 20), (5, 80, 256)])
def test_components_equal_brute_force(spark, rows, monkeypatch, words, percent, tile):
    monkeypatch.setattr(minhash, "TILE_CLASSES", tile)
    monkeypatch.setattr(minhash, "HUB_PAIRS", 10 * tile)
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, digest string, n int")
    got = sorted(map(tuple, near_duplicates(docs, words, percent).collect()))
    assert got == by_brute_force(rows, words, percent)


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, None), (5, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs, 3, 85).collect()), key=str)
    assert got == sorted([(None, 2, 4, False)] * 2 + [(4, 2, 4, True), (4, 0, 4, True), (5, 0, 5, True)], key=str)
    assert near_duplicates(docs.where("false")).count() == 0
