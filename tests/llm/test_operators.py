"""Training-data operators against brute force, exact round trips and their own laws.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scicorpus.llm import (
    chat, exact_dedup, host_rules, mixing, packing, repeats, sharding, simhash, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, source string, size string, row int, digest string"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(r: random.Random, n: int) -> str:
    return " ".join(r.choice(["alpha", "beta", "Gamma,", "delta.", "été", "x\ny"]) + str(r.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    texts = [None, "", " \n", "word", "a b", "a  b", "ab", "x" * 5000, words(r, 4000)]
    texts += [words(r, r.randint(1, 300)) for _ in range(60)]
    texts += texts[20:40] + [t + " end" for t in texts[40:50]]
    return [(i, t, [None, "a", "b", "c"][i % 4], "extra", 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.md5_digest, lambda text: F.unhex(F.substring(F.md5(text), 1, 2))])
def test_exact_groups_survive_digest_collisions(docs, rows, digest):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append((-len(text or ""), doc_id))
    got = by_id(exact_dedup.exact_groups(docs, digest))
    assert len(got) == len(rows)
    for text, members in groups.items():
        for _, doc_id in members:
            row = got[doc_id]
            assert (row.keep_id, row.group_size) == (min(members)[1], len(members))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_prefix_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    library, steps = Tokenizer.from_file(BYTE_BPE), token_counts.PrefixSteps(BYTE_BPE)
    for text in ["foo's we're 're 'r", "a  <|endoftext|>  b", "\xa0 b\xa0\n é̂ 漢字 😀😀 \x1c", "-" * 90 + "x", " " * 70 + "x", "\t\r\n\n y"]:
        counts = np.cumsum(np.frombuffer(steps.of(text), np.int8)).tolist()
        assert counts == [len(library.encode(text[:i]).ids) for i in range(1, len(text) + 1)]
    counted = token_counts.count_tokens(docs, BYTE_BPE)
    assert {i: r.n_tokens for i, r in by_id(counted).items()} == {i: len(library.encode(t or "").ids) for i, t, *_ in rows}
    for doc_id, row in by_id(token_counts.characters_within(counted, 10)).items():
        text = rows[doc_id][1] or ""
        assert len(library.encode(text[:row.n_characters]).ids) <= 10


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_BPE)
    packed = packing.pack_documents(docs, WORD_BPE, 256, with_ids=True).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        texts[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text, *_ in rows:
        ids = [i for _, part in sorted(texts[doc_id]) for i in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(row.length for row in packed) / 256 + 1


def test_word_ids_equal_the_library():
    """Case, marks, accents and markers of special tokens, all made up for the test."""
    texts = ["", "  ", "Ünïcode É, x", "<|ENDOFTEXT|> a<|endoftext|>, B", "It's DON'T. 12.5, e\u0301A\u0301, \u0130x. \u03a3\u03a3. \u03a3",
             "a\xa0b,\u2003C.", "x\u200d,y ...\x1cA,\x85b", "A,\u0338 B.\u0301", "q,<|endoftext|>Z", "\u212aK. \ufb01X,² aª!", "WORD### word***"]
    ids = packing.WordIds(WORD_BPE)
    for part in (texts[:4], texts[4:], texts * 2):
        got = [np.frombuffer(one, "<u4").tolist() for one in ids.of(pa.array(part))]
        assert got == [e.ids for e in ids.tokenizer.encode_batch(part, add_special_tokens=False)]


def fewest_bins(lengths, room):
    """Tries every way to put the pieces into bins."""
    best = len(lengths)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for k in range(len(fills)):
            if fills[k] + lengths[i] <= room:
                place(i + 1, [*fills[:k], fills[k] + lengths[i], *fills[k + 1:]])
        place(i + 1, [*fills, lengths[i]])

    place(0, [])
    return best


def test_local_search_frees_bins():
    lengths = np.random.default_rng(1).integers(300, 1100, 2000)
    first = packing.best_fit(lengths, 2048)
    better = packing.local_search(lengths, first, 2048)
    assert np.bincount(better, lengths).max() <= 2048
    assert len(np.unique(better)) < len(np.unique(first)) - 8


def test_small_groups_are_packed_nearly_as_well_as_possible():
    r, extra = np.random.default_rng(3), 0
    for _ in range(60):
        lengths = r.integers(10, 60, 9)
        packed = packing.local_search(lengths, packing.best_fit(lengths, 100), 100)
        assert np.bincount(packed, lengths).max() <= 100
        extra += len(np.unique(packed)) - fewest_bins(lengths.tolist(), 100)
    assert 0 <= extra <= 2


def test_simhash_components_equal_all_pairs(spark, docs, rows):
    prints = {r.doc_id: int(r.fingerprint, 16) for r in simhash.near_duplicates(docs).collect()}
    r = random.Random(2)
    values = {v - (1 << 64) if v >> 63 else v for v in prints.values()}
    base = r.getrandbits(63)
    values |= {base ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for _ in range(300)}
    classes = spark.createDataFrame([(v,) for v in values], "fp long")
    from scicorpus.llm.components import connected_components
    from scicorpus.llm.tables import Scratch

    got = {x.node: x.root for x in connected_components(simhash.near_links(classes), Scratch(spark, "test")).collect()}
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                parent[find(a)] = find(b)
    sizes = Counter(map(find, values))
    assert set(got) == {v for v in values if sizes[find(v)] > 1}
    assert len({(got[v], find(v)) for v in got}) == len(set(got.values())) == len({find(v) for v in got})


@pytest.mark.parametrize("max_group", [250, 3])
def test_repeats_equal_brute_force(spark, max_group):
    r = random.Random(3)

    def noise(n, letters="abcd é\n"):
        return "".join(r.choice(letters) for _ in range(n))

    passage = noise(90)
    texts = [None, "", "x" * 100, "ab" * 60, passage, passage, *(noise(r.randint(20, 200), "ab") for _ in range(20))]
    texts += [noise(r.randint(0, 60)) + passage[r.randint(0, 30):r.randint(50, 90)] + noise(r.randint(0, 60)) for _ in range(60)]
    data = [(t or "").encode() for t in texts]
    found = Counter(d[p:p + 40] for d in data for p in range(len(d) - 39))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(repeats.remove_repeats(df, 40, 8, max_group))
    for i, d in enumerate(data):
        gone = {q for p in range(len(d) - 39) if found[d[p:p + 40]] > 1 for q in range(p, p + 40)}
        kept = bytes(b for p, b in enumerate(d) if p not in gone)
        assert (got[i].n_removed, got[i].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_mix_comes_near_its_targets(docs):
    mixed = mixing.mix_documents(docs).collect()
    targets = {r.source_size: r.target for r in mixed}
    taken, largest = Counter(), Counter()
    for r in mixed:
        assert r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        largest[r.source_size] = max(largest[r.source_size], r.size)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets))
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, mixing.mix_documents(docs).collect()))


def test_mix_is_close_and_does_not_depend_on_splits(spark):
    r = random.Random(6)
    rows = [(i, " ".join("w" * (2000 if i % 97 == 0 else r.randint(1, 120))), "abc"[i % 7 % 3]) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [mixing.mix_documents(df.repartition(n)).collect() for n in (2, 12)]
    assert Counter(map(tuple, mixes[0])) == Counter(map(tuple, mixes[1]))
    taken, targets = Counter(), {}
    for row in mixes[0]:
        assert row.taken <= 2 * row.size
        taken[row.source_size] += row.taken
        targets[row.source_size] = row.target
    assert all(taken[s] == pytest.approx(target, rel=0.001) for s, target in targets.items())


def test_shards_are_even_and_edits_move_little(spark):
    df = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    placed = sharding.shard_documents(df, 8, 512).collect()
    loads, slots = Counter(), defaultdict(list)
    for r in placed:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == 5000 and max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = sharding.slot_sizes(sharding.with_slots(df, 512)).cache()
    old = sharding.edit_slot_map(sizes, 8).cache()
    new = sharding.edit_slot_map(sizes, 9, old)
    moved = new.join(old.withColumnRenamed("shard", "old"), "virtual_slot").where("shard <> old")
    # a ninth shard takes a ninth of the bytes; hardly more than that may move
    bytes_moved = moved.join(sizes, "virtual_slot").agg(F.sum("slot_bytes")).first()[0]
    assert sum(loads.values()) / 9 * 0.9 < bytes_moved < sum(loads.values()) / 9 * 1.1


def test_only_the_longest_log_is_rendered(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", None), (3, 0, "user", "hi"),
             (3, 1, "assistant", None), (4, 0, None, "<|im_end|>"), (None, None, "user", "hi"), (4, 0, None, "<|im_end|>")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in chat.format_conversations(df).collect()}
    assert got == {2: (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"),
                   4: (1, 1, "<|im_start|>\n<| im_end|><|im_end|>\n")}


def test_rules_count_and_reject_bad_hosts(spark):
    assert host_rules.text_counts("a b c\n#a b c\n\na b c") == (9, 10, 1, 1, 6)
    bad = [(i, "spam " * 60, "bad") for i in range(40)] + [(40, " ".join(map(str, range(80))), "bad")]
    good = [(100 + i, " ".join(map(str, range(i, i + 80))), f"good{i % 3}") for i in range(60)]
    got = by_id(host_rules.judge_documents(spark.createDataFrame(bad + good, "doc_id long, text string, source string")))
    assert not any(got[i].kept for i, *_ in bad) and not got[40].base_failed
    assert all(got[i].kept for i, *_ in good)


def test_prior_is_recovered_from_many_small_hosts():
    r = np.random.default_rng(7)
    n = r.integers(1, 6, 40_000)
    k = r.binomial(n, r.beta(2, 6, len(n)))
    a, b = host_rules.beta_prior(n.sum(), (n * n).sum(), len(n), k.sum(), (k * k / n).sum())
    assert abs(a - 2) < 0.3 and abs(b - 6) < 0.9


def test_toxic_words_are_found_in_new_texts(spark):
    r = random.Random(4)
    texts = [" ".join(r.choice(["stone", "river", "cloud", "garden", "window"]) + str(r.randint(0, 10**6)) for _ in range(100)) for _ in range(300)]
    toxic = [int(i % 4 == 0) for i in range(300)]
    texts = [t.replace(" ", f" {r.choice(['vilez', 'nastyq'])} ", 3) if bad else t for t, bad in zip(texts, toxic)]
    chain = toxicity.fit_chain(texts[:200], toxic[:200])
    df = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    got = by_id(toxicity.score_toxicity(df, chain))
    assert all((got[i].score > 0.7) == bool(toxic[i]) for i in range(200, 300))
    assert got[900].score == got[901].score == 0
    row = got[200]
    assert {texts[200][a:b] for a, b in zip(row.starts, row.ends)} <= {"vilez", "nastyq"} and row.starts


def test_short_texts_and_last_windows_are_learnt_from():
    r = random.Random(6)

    def text(n: int, toxic: int) -> str:  # made-up comments; the toxic word comes last
        return " ".join([f"garden{r.randint(0, 10**6)}" for _ in range(n)] + ["vilez"] * toxic)

    for n in (10, toxicity.WINDOW + 10):
        toxic = [int(i % 4 == 0) for i in range(200)]
        tagger = toxicity.Tagger(toxicity.fit_chain([text(n, bad) for bad in toxic], toxic))
        assert max(tagger.tag(text(n, 1))[1], default=0) > 0.7
        assert max(tagger.tag(text(n, 0))[1], default=0) < 0.3


def test_each_token_counts_once_in_training():
    texts = ["", "a b", " ".join("b" * 100), " ".join("a" * 60)]
    where, states, counts = toxicity._windows(texts, [0, 1, 0, 1], {"a": 0})
    assert counts.sum() == 162 and len(where) == states.sum() == 61


def test_only_copies_of_one_text_leave_the_training_set():
    r = random.Random(7)
    vocabulary = [f"garden{i}" for i in range(3000)]
    unlike = [" ".join(r.sample(vocabulary, 30)) for _ in range(200)]
    short = ["you are vilez", "that was vilez again", "so vilez"]  # made-up comments
    texts = unlike + short + [text + " end" for text in unlike[:50]]
    assert toxicity.without_copies(texts, [0] * len(texts))[0] == unlike + short


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark):
    r = random.Random(8)
    texts = [" ".join(f"w{r.randint(0, 10**6)}" for _ in range(80)) for _ in range(40)]
    rows = [(None if i % 2 else 7, text, "a") for i, text in enumerate(texts)]
    df = spark.createDataFrame([*rows, *rows[:4], (7, "short", "a"), (None, "short", "a")], "doc_id long, text string, source string")
    for kept in (exact_dedup.drop_exact_copies(df), simhash.keep_one_of_each(df)):
        assert sorted(row.text for row in kept.collect()) == sorted([*texts, "short"])
    assert sorted(row.text for row in host_rules.drop_rejected(df).collect()) == sorted(texts + texts[:4])
    taken = sum(row.taken for row in mixing.mix_documents(df).collect())
    assert abs(mixing.repeat_documents(df).agg(F.sum(mixing.n_words())).first()[0] - taken) <= 80


def test_repeats_in_rows_without_ids_are_removed(spark):
    shared = "".join(random.Random(9).choices("abcdefgh ", k=500))
    df = spark.createDataFrame([(None, "x" + shared), (None, shared + "y"), (1, "z" + shared + "z")], "doc_id long, text string")
    assert [row.n_removed for row in repeats.remove_repeats(df).collect()] == [500] * 3


def test_packed_sequences_hold_their_tokens(spark, docs):
    import corpus_pipeline

    packed = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert packed and all((len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row.ids_crc32) for row in packed)


def test_links_of_other_radii_connect_all_near_pairs(spark):
    r = random.Random(10)
    fps = [r.getrandbits(64) for _ in range(10)]
    for _ in range(40):
        fps.append(r.choice(fps) ^ sum(1 << i for i in r.sample(range(64), r.randint(1, 4))))
    fps = sorted({fp - (fp >> 63 << 64) for fp in fps})

    def groups(links):
        root = {fp: fp for fp in fps}
        for a, b in links:
            root = {fp: root[a] if top == root[b] else top for fp, top in root.items()}
        return {frozenset(fp for fp in fps if root[fp] == top) for top in root.values()}

    for bits in (1, 3):
        near = {(a, b) for a in fps for b in fps if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        links = {tuple(row) for row in simhash.near_links(spark.createDataFrame([(fp,) for fp in fps], "fp long"), bits).collect()}
        assert links <= near and groups(links) == groups(near)


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("false")
    chain = toxicity.Chain()
    for result in (exact_dedup.drop_exact_copies(none), host_rules.drop_rejected(none), simhash.keep_one_of_each(none),
                   mixing.repeat_documents(none), packing.pack_documents(none, WORD_BPE), repeats.remove_repeats(none),
                   sharding.shard_documents(none), token_counts.count_tokens(none, BYTE_BPE),
                   toxicity.score_toxicity(none, chain)):
        assert result.count() == 0


def test_filters_keep_columns_and_one_row_of_each_group(docs):
    for kept in (exact_dedup.drop_exact_copies(docs.union(docs)), simhash.keep_one_of_each(docs.union(docs))):
        assert kept.columns == docs.columns
        assert kept.count() == kept.select("doc_id").distinct().count() < docs.count()
