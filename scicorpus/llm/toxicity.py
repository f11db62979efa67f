"""Toxic passages, tagged by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words and word beginnings that occur
almost only in toxic documents mark tokens there; all tokens of clean documents count as
clean, marked or not.  A two-state chain is fitted to these labelled tokens, so it learns how
far to trust each mark and how toxic words cluster.  Scoring runs forward and backward over a
whole text.  A document's score is the probability that at least one of its marked tokens is
toxic, and the likely ones are returned with their place in the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import documents, map_batches, text_or_empty

#: labelled documents that a model is fitted on at most
MAX_TRAINING_DOCUMENTS = 8_000
#: words by which copies of a text are recognised
KNOWN_WORDS = 8
#: characters of the word beginnings that serve as features
BEGINNINGS = range(3, 9)
#: evidence (log-likelihood ratio) and share of toxic documents that a mark needs
MIN_EVIDENCE, MIN_PRECISION = 15.0, 0.7
#: tokens in the stretches of text that the chain is fitted on
WINDOW = 48
#: words whose score a Python worker remembers before it starts afresh
MAX_REMEMBERED = 500_000
LIKELY = 0.5

WORD = re.compile(r"\S+")


def features(word: str) -> list[str]:
    """A word without the punctuation around it, and its beginnings (ending in ``*``)."""
    word = word.strip(".,;:!?\"'()[]{}#*-_")
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))] if word else []


@dataclass
class Chain:
    """Weights of the marks, of a toxic token as such, and of each pair of neighbouring states."""

    marks: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def without_copies(texts: list[str], toxic: list[int]) -> tuple[list[str], list[int]]:
    """Drop texts that mostly repeat one earlier text.

    The rare words of a toxic text with many copies would look like marks.  Each text is known
    by the hashes of a few of its longer words, the same ones for near copies; a text with too
    few of them is known by shorter words too.
    """
    hashes = [sorted({(len(word) <= 5, crc32(word.encode())) for word in text.split()})[:KNOWN_WORDS] for text in texts]
    number = {word: i for i, word in enumerate(set().union(*hashes), 1)}
    known = np.zeros((len(texts), KNOWN_WORDS), np.int64)  # 0 stands for no word
    for row, own in zip(known, hashes, strict=True):
        row[:len(own)] = [number[word] for word in own]
    kept, own = [], np.zeros(len(number) + 1, bool)
    for i, row in enumerate(known):
        own[row[row > 0]] = True
        if 2 * own[known[:i]].sum(axis=1).max(initial=0) <= np.count_nonzero(row):
            kept.append(i)
        own[row] = False
    return [texts[i] for i in kept], [toxic[i] for i in kept]


def find_marks(texts: list[str], toxic: list[int]) -> list[str]:
    """Features that occur almost only in toxic documents."""
    words = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        words[label].update(set(text.lower().split()))
    found = (Counter(), Counter())
    for label in (1, 0):
        for word, n in words[label].items():
            for name in features(word):
                if label or name in found[1]:
                    found[label][name] += n
    share = sum(words[1].values()) / sum(map(sum, (words[0].values(), words[1].values())))
    marks = []
    for name, bad in found[1].items():
        good = found[0][name]
        precision = bad / (bad + good)
        if precision < MIN_PRECISION:
            continue
        evidence = bad * math.log(precision / share)
        if good:
            evidence += good * math.log((1 - precision) / (1 - share))
        if evidence >= MIN_EVIDENCE:
            marks.append(name)
    return sorted(marks)


def _windows(texts: list[str], toxic: list[int], number: dict[str, int]):
    """Stretches of tokens, which together hold every token of the texts once.

    Returns marks as (window, place, mark) triples, the state of each token, and how often it
    counts: 0 in the part of a window that no text fills.  Windows without marks differ in their
    length only, so each length is one window that counts as often as it occurs.
    """
    where, states, counts = [], [], []
    unmarked = Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = text.lower().split()
        marked: dict[int, list[tuple[int, int]]] = {}
        for i, word in enumerate(words):
            if ids := [number[f] for f in features(word) if f in number]:
                marked.setdefault(i // WINDOW, []).extend((i % WINDOW, mark) for mark in ids)
        for k in range(-(-len(words) // WINDOW)):
            length = min(WINDOW, len(words) - k * WINDOW)
            if k not in marked:
                unmarked[length] += 1
                continue
            state = np.zeros(WINDOW, np.int8)
            for place, mark in marked[k]:
                where.append((len(states), place, mark))
                state[place] = label
            states.append(state)
            counts.append(np.arange(WINDOW) < length)
    for length, n in sorted(unmarked.items()):
        states.append(np.zeros(WINDOW, np.int8))
        counts.append(n * (np.arange(WINDOW) < length))
    return (np.array(where, np.int64).reshape(-1, 3), np.array(states, np.int64).reshape(-1, WINDOW),
            np.array(counts, np.float64).reshape(-1, WINDOW))


def fit_chain(texts: list[str], toxic: list[int], steps: int = 80, rate: float = 0.3) -> Chain:
    """Fit the chain by gradient ascent on the likelihood of the labelled tokens."""
    texts, toxic = without_copies(texts, toxic)
    marks = find_marks(texts, toxic) if 0 < sum(toxic) < len(toxic) else []
    where, states, counts = _windows(texts, toxic, {name: i for i, name in enumerate(marks)})
    if not marks or not len(where):
        return Chain()
    n = len(states)
    row, place, mark = where.T
    # parameters: marks, bias, and moves between states (staying clean is the reference)
    theta = np.concatenate([np.full(len(marks), 2.0), [-4.0], [0.0, 0.0, 0.0]])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    seen = np.concatenate([np.bincount(mark, states[row, place], len(marks)), [states.sum()], _moves(
        np.eye(2)[states][:, :-1, :, None] * np.eye(2)[states][:, 1:, None, :], counts)])
    for step in range(1, steps + 1):
        moves = np.array([[0.0, theta[-3]], [theta[-2], theta[-1]]])
        toxic_score = np.full((n, WINDOW), theta[-4])
        np.add.at(toxic_score, (row, place), theta[mark])
        one, pair = _forward_backward(toxic_score, moves, counts > 0)
        expected = np.concatenate([np.bincount(mark, one[row, place], len(marks)), [(one * counts).sum()],
                                   _moves(pair, counts)])
        slope = (seen - expected) - 0.05 * theta * (np.arange(len(theta)) < len(marks))
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        theta += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Chain(dict(zip(marks, theta[:len(marks)].tolist(), strict=True)), float(theta[-4]),
                 np.array([[0.0, theta[-3]], [theta[-2], theta[-1]]]))


def _moves(pair: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.einsum("ntij,nt->ij", pair, counts[:, 1:])
    return np.array([total[0, 1], total[1, 0], total[1, 1]])


def _forward_backward(toxic_score: np.ndarray, moves: np.ndarray, filled: np.ndarray):
    """Probabilities of a toxic token, and of each pair of neighbouring states, in all windows.

    They hold for the ``filled`` places, on which the others, all at the end, have no influence.
    """
    n, length = toxic_score.shape
    emit = np.stack([np.ones((n, length)), np.exp(np.clip(toxic_score, -30, 30))], axis=2)
    step = np.exp(np.clip(moves, -30, 30))
    ahead, behind = np.empty((n, length, 2)), np.ones((n, length, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, length):
        ahead[:, t - 1] /= ahead[:, t - 1].sum(axis=1, keepdims=True)
        ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
    for t in range(length - 2, -1, -1):
        behind[:, t] = (behind[:, t + 1] * emit[:, t + 1]) @ step.T
        behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        behind[~filled[:, t + 1], t] = 1.0
    both = ahead * behind
    pair = ahead[:, :-1, :, None] * step * (emit[:, 1:] * behind[:, 1:])[:, :, None, :]
    return both[..., 1] / both.sum(axis=2), pair / pair.sum(axis=(2, 3), keepdims=True)


class Tagger(dict):
    """Scores of words, and the forward and backward pass over whole texts."""

    def __init__(self, chain: Chain):
        super().__init__()
        self.chain = chain
        self.step = np.exp(np.clip(chain.moves, -30, 30))
        self.unmarked: dict[int, np.ndarray] = {}

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        marks = self.chain.marks
        score = self[word] = sum(marks.get(f, 0.0) for f in features(word))
        return score

    def across(self, tokens: int) -> np.ndarray:
        """The passage over so many unmarked tokens, which all look alike, and to the next one."""
        if tokens not in self.unmarked:
            one = self.step * np.array([1.0, math.exp(max(self.chain.bias, -30))])
            power = np.linalg.matrix_power(one / np.abs(np.linalg.eigvals(one)).max(), tokens)
            self.unmarked[tokens] = power
        return self.unmarked[tokens]

    def tag(self, text: str) -> tuple[list[int], list[float]]:
        """Numbers of the marked tokens of a text and their probabilities of being toxic."""
        words = text.lower().split()
        scores = list(map(self.__getitem__, words))
        if not any(scores):
            return [], []
        marked = [i for i, score in enumerate(scores) if score]
        emit = [np.array([1.0, math.exp(min(max(scores[i] + self.chain.bias, -30), 30))]) for i in marked]
        ahead, behind = [], [np.ones(2) @ self.across(len(words) - 1 - marked[-1]).T]
        state = np.ones(2)
        for k, i in enumerate(marked):
            gap = i - (marked[k - 1] + 1 if k else 0)
            state = state @ self.across(gap) if gap else state
            state = (state @ self.step if i else state) * emit[k]
            state = state / state.sum()
            ahead.append(state)
        for k in range(len(marked) - 1, 0, -1):
            back = self.across(marked[k] - marked[k - 1] - 1) @ (self.step @ (emit[k] * behind[-1]))
            behind.append(back / back.sum())
        both = [a * b for a, b in zip(ahead, reversed(behind), strict=True)]
        return marked, [float(b[1] / b.sum()) for b in both]


def learn(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> Chain:
    """Fit a chain on the texts of at most ``most`` rows of ``labels`` (``doc_id, toxic``).

    The rows are chosen by a hash of their id before any text is read.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most))
    # at most ``most`` narrow rows are broadcast
    rows = (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda r: (crc32(r.text.encode()), str(r.doc_id)))
    return fit_chain([r.text for r in rows], [min(max(r.toxic, 0), 1) for r in rows])


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id, score, starts, ends``: how likely a text is toxic, and where.

    ``starts`` and ``ends`` are character offsets of the tokens that are more likely toxic than
    not.  Texts without marked tokens, empty and null ones included, score 0.  Only ``doc_id``
    and ``text`` are read; repeated rows score alike, and an empty table gives no rows.
    """
    tagger = Tagger(chain)

    def score(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": batch["doc_id"], "score": [], "starts": [], "ends": []}
        for text in batch["text"]:
            marked, chances = tagger.tag(text)
            likely = {i for i, chance in zip(marked, chances, strict=True) if chance > LIKELY}
            spans = [m.span() for i, m in enumerate(WORD.finditer(text)) if i in likely] if likely else []
            out["score"].append(1.0 - math.prod(1.0 - chance for chance in chances))
            out["starts"].append([start for start, _ in spans])
            out["ends"].append([end for _, end in spans])
        return out

    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    return map_batches(docs.select("doc_id", text_or_empty().alias("text")), score,
                       f"doc_id {id_type}, score double, starts array<int>, ends array<int>")


def held_out():
    """Whether a document is kept from training: a third of all, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model fitted on the labelled ones that aren't held out."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    chain = learn(docs, labels.where(~held_out()))
    return score_toxicity(docs, chain).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "starts", "ends")
