"""Token counts of every prefix of a text, for byte-level BPE tokenizers.

Truncating a text to a token budget, or asking how many tokens its first n characters take,
normally means encoding it again and again.  Here one pass stores how the count changes with
each further character, and every such question is answered from that.

The counts come from dynamic programming over prefixes.  In byte-pair encoding the last token
of a prefix decides everything: the encoding of a prefix is the encoding of a shorter prefix
plus one more token, and exactly one token fits, namely the one whose boundary with the token
before it no merge would have crossed.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, map_batches, text_or_empty, tokenizer_file

#: characters with the Unicode property White_Space
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: white space and the word after it: counts in one such stretch don't depend on the others
STRETCH = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
WHITE = re.compile(f"[{SPACES}]*")
#: stretches, and beginnings of words, that a Python worker remembers before it starts afresh
MAX_REMEMBERED = 800_000
#: bytes of the longest word whose beginnings are remembered
LONGEST_SHARED = 48
PAIR = (2,)
#: each change of a count as a signed byte
STEP = {n: n.to_bytes(1, signed=True) for n in range(-128, 128)}


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Merges:
    """The merge rules of a byte-level BPE tokenizer, and the prefix counts they give."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.rank: dict[tuple[bytes, bytes], int] = {}
        #: token: its two parts and the rank of the merge that makes it
        self.made: dict[bytes, tuple[bytes, bytes, int]] = {}
        for i, rule in enumerate(spec["model"]["merges"]):
            left, right = (bytes(alphabet[c] for c in part) for part in (rule.split(" ") if isinstance(rule, str) else rule))
            self.rank[left, right] = i
            self.made.setdefault(left + right, (left, right, i))
        lengths: dict[bytes, set[int]] = {}
        for token in self.made:
            lengths.setdefault(token[-3:], set()).add(len(token))
        #: the last three bytes of a token: the lengths such tokens have, longest first
        self.lengths = {end: (*sorted(found, reverse=True), 2) for end, found in lengths.items()}
        #: beginnings of words seen so far: their last token and how the count changed up to there
        self.seen: dict[bytes, tuple[bytes, int, bytes]] = {b"": (b"", 0, b"")}
        self.fits = lru_cache(1_000_000)(self._fits)

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether BPE keeps the boundary between two neighbouring tokens.

        Undoes the merges that made both tokens, latest first.  The boundary is lost if the
        parts that touch it at some moment would have merged before the next merge on record;
        of equal merges the left one comes first.
        """
        never = len(self.rank)
        until = never
        while True:
            if self.rank.get((left, right), never) < until:
                return False
            made_left = self.made[left][2] if len(left) > 1 else -1
            made_right = self.made[right][2] if len(right) > 1 else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = made_left, self.made[left][1]
            else:
                until, right = made_right + 1, self.made[right][0]

    def counts(self, data: bytes) -> list[int]:
        """Tokens of each prefix of ``data``, which no pre-tokenizer rule divides; [0] is 0."""
        if len(data) <= LONGEST_SHARED:
            return self._shared_counts(data)
        count, last = [0] * (len(data) + 1), [b""] * (len(data) + 1)
        made, lengths, fits = self.made, self.lengths, self.fits
        for end in range(1, len(data) + 1):
            for length in lengths.get(data[max(0, end - 3):end], PAIR):
                start = end - length
                if start >= 0 and (token := data[start:end]) in made and (not start or fits(last[start], token)):
                    break
            else:
                start, token = end - 1, data[end - 1:end]
            count[end], last[end] = count[start] + 1, token
        return count

    def _shared_counts(self, data: bytes) -> list[int]:
        """The same for a word of usual length, going on from the longest beginning seen before."""
        return [0, *accumulate(array("b", self.shared_steps(data)))]

    def shared_steps(self, data: bytes) -> bytes:
        """The changes of the count with each byte of a word."""
        seen, made, lengths, fits = self.seen, self.made, self.lengths, self.fits
        if data in seen:
            return seen[data][2]
        if len(seen) > MAX_REMEMBERED:
            seen = self.seen = {b"": (b"", 0, b"")}
        known = len(data) - 1
        while data[:known] not in seen:
            known -= 1
        _, count, steps = seen[data[:known]]
        for end in range(known + 1, len(data) + 1):
            for length in lengths.get(data[end - 3:end] if end > 3 else data[:end], PAIR):
                start = end - length
                if start >= 0 and (token := data[start:end]) in made:
                    before = seen[data[:start]]
                    if not start or fits(before[0], token):
                        break
            else:
                token, before = data[end - 1:end], seen[data[:end - 1]]
            steps += STEP[before[1] + 1 - count]
            count = before[1] + 1
            seen[data[:end]] = token, count, steps
        return steps


class PrefixSteps(dict):
    """For a stretch of text: how the token count changes with each character, as signed bytes."""

    def __init__(self, path: str):
        import regex

        super().__init__()
        self.merges = Merges(path)
        self.special = re.compile("(" + "|".join(map(re.escape, self.merges.special)) + ")") if self.merges.special else None
        # how byte-level tokenizers divide a word before merging
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+")

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        steps = self[stretch] = self._simple(stretch) or self._any(stretch)
        return steps

    def _simple(self, stretch: str) -> bytes | None:
        """Quick answers for the usual stretches: a word after a space, a comma after that."""
        if stretch[-1] in ",.;:?!" and stretch[-2:-1].isalpha():
            return self[stretch[:-1]] + STEP[1]
        if stretch[0] == "\n" and stretch[1:2].isalpha():
            return STEP[1] + self[stretch[1:]]
        if len(stretch) <= LONGEST_SHARED // 4 * 3 and stretch[stretch[0] == " ":].isalpha():
            data = stretch.encode()
            steps = self.merges.shared_steps(data)
            return steps if len(data) == len(stretch) else _per_character(data, steps)
        return None

    def _any(self, stretch: str) -> bytes:
        white = len(WHITE.match(stretch)[0])
        counts = self._by_character(stretch[:white])
        if white < len(stretch):
            # the last space joins the word; any other last white space stands alone
            base = counts[white - 1] if white else 0
            start = white
            if white and stretch[white - 1] == " ":
                start = white - 1
            elif white:
                base += self._by_character(stretch[white - 1])[-1]
            counts = counts[:white + 1]
            for part in self.words.findall(stretch[start:]):
                within = self._by_character(part)
                if part[0] == "'" and len(part) == 3 and part[1:].isalpha():
                    within[2] = 2  # 're, 've and 'll are whole only at their last letter
                counts += [base + n for n in within[1 + (start < white):]]
                start, base = white, base + within[-1]
        return array("b", map(int.__sub__, counts[1:], counts)).tobytes()

    def _by_character(self, text: str) -> list[int]:
        data = text.encode()
        counts = self.merges.counts(data)
        if len(data) == len(text):
            return counts
        return [0] + [n for i, n in enumerate(counts[1:], 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def of(self, text: str) -> bytes:
        """The steps of a whole text; the strings of special tokens in it count as one token."""
        if self.special is None or not self.special.search(text):
            return b"".join(map(self.__getitem__, STRETCH.findall(text)))
        steps = b""
        for i, part in enumerate(self.special.split(text)):
            if i % 2 == 0:
                before = part
                continue
            # up to its last character the string is ordinary text
            partly = b"".join(map(self.__getitem__, STRETCH.findall(before + part[:-1])))
            given_up = total(partly[len(before):])
            steps += partly + array("b", [1 - given_up]).tobytes()
        return steps + b"".join(map(self.__getitem__, STRETCH.findall(before)))


def _per_character(data: bytes, steps: bytes) -> bytes:
    """Changes per character from changes per byte of UTF-8; both wrap around at 256."""
    out = bytearray()
    for byte, step in zip(data, steps, strict=True):
        if byte & 0xC0 == 0x80:
            out[-1] = (out[-1] + step) & 0xFF
        else:
            out.append(step)
    return bytes(out)


def total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


@lru_cache(1)
def prefix_steps(path: str) -> PrefixSteps:
    """One per Python worker, kept between tasks."""
    return PrefixSteps(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, steps`` of each row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, present on
    every node.  ``steps`` holds one signed byte per character: the change of the token count
    when that character is added.  Their sum over a prefix is its exact number of tokens.

    A null text is empty and has no tokens.  Columns other than ``doc_id`` and ``text`` are
    ignored, repeated rows are each counted, and an empty table gives no rows.
    """
    def count(batch: dict[str, list]) -> dict[str, list]:
        steps = list(map(prefix_steps(tokenizer).of, batch["text"]))
        return {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                "n_tokens": list(map(total, steps)), "steps": steps}

    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    return map_batches(docs.select("doc_id", text_or_empty().alias("text"),
                                   F.octet_length(text_or_empty()).cast("long").alias("n_bytes")),
                       count, f"doc_id {id_type}, n_bytes long, n_tokens long, steps binary")


def characters_within(counted: DataFrame, budget: int) -> DataFrame:
    """``doc_id, n_characters``: the longest beginning of each text of at most ``budget`` tokens."""
    def cut(batch: dict[str, list]) -> dict[str, list]:
        longest = []
        for steps in batch["steps"]:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
            longest.append(int(fits[-1]) + 1 if len(fits) else 0)
        return {"doc_id": batch["doc_id"], "n_characters": longest}

    id_type = "long" if dict(counted.dtypes)["doc_id"] == "bigint" else "string"
    return map_batches(counted.select("doc_id", "steps"), cut, f"doc_id {id_type}, n_characters long")


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counted = count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
