"""Best-fit packing of tokenised documents into training sequences.

Documents become pieces of at most one sequence's length; only longer documents are cut.
Pieces are dealt into groups of bounded size.  Each group is packed best-fit first and then
improved by local search: documents move to fuller sequences, or one or two of them change
places with a shorter one there, so the squared fill grows and the emptiest sequences run
empty.  Sequences with room left are dealt anew, whole, and searched again until that frees
no more of them.  The number of sequences never rises.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..session import ship_package
from .tables import Scratch, arrow_schema, byte_slices, documents, text_or_empty, tokenizer_file

SEQUENCE_LENGTH = 2048
#: pieces that one task packs together
GROUP_PIECES = 16_384
#: words whose token ids a Python worker remembers; beyond, it forgets those that the batch at hand lacks
MAX_REMEMBERED = 2_000_000
#: bytes of text encoded at a time; words that repeat among them are looked up once
ENCODED_BYTES = 32_000_000


class WordIds:
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    White space leaves no trace in the ids of such tokenizers, so the ids of a text are those
    of its words.  ``divides`` tells whether that holds; otherwise whole texts are encoded.
    Each different word is encoded once, and texts are put together inside Arrow.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_binary())
        probe = "It's a\tTest,  with 12 \n words ."
        self.divides = self._encode([probe])[0] == b"".join(self._encode(probe.split()))
        self.plain = self._encode(["Test,", "Test.##"]) == [b"".join(self._encode(["test", end])) for end in (",", ".##")]

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def of(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text."""
        if not self.divides:
            yield from (self._encode([text.as_py()])[0] for text in texts)
            return
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield bytes(data[start:end])

    def _of_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        if not self.plain:
            return self._remembered(words)
        # words of letters share their ids whatever their case and the marks after them
        found = pc.extract_regex(words, pattern=r"^(?P<letters>\pL+)(?P<marks>[^\pL\pM\pN'<]*)$")
        letters, marks = found.flatten()
        parts = pa.concat_arrays([pc.coalesce(pc.ascii_lower(letters), words), marks.fill_null("")]).dictionary_encode()
        ids = self._remembered(parts.dictionary)
        return pc.binary_join_element_wise(ids.take(parts.indices[:len(words)]), ids.take(parts.indices[len(words):]),
                                           pa.scalar(b"", pa.large_binary()))

    def _remembered(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        places = pc.index_in(words, value_set=self.words)
        if places.null_count:
            new = words.filter(places.is_null())
            if len(self.words) + len(new) > MAX_REMEMBERED:
                used = places.drop_null()
                self.words, self.ids = self.words.take(used), self.ids.take(used)
            encoded = [pa.array(self._encode(new.slice(start, 10_000).to_pylist()), pa.large_binary())
                       for start in range(0, len(new), 10_000)]
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, *encoded])
            places = pc.index_in(words, value_set=self.words)
        return self.ids.take(places)


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """One per Python worker, kept between tasks."""
    return WordIds(path)


def document_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                    end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's token ids, cut at ``length``.

    ``tokenizer`` is the path of a file of the ``tokenizers`` library, present on every node.
    Every document ends with ``end_id``, so an empty or null text gives one piece of length 1.
    ``with_ids`` adds the ids themselves as ``ids``, little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: dict[str, list] = {name: [] for name in names}
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), word_ids(tokenizer).of(batch["text"]), strict=True):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * length)):
                part = ids[start:start + 4 * length]
                row = (doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), part)
                for name, value in zip(names, row, strict=False):
                    out[name].append(value)
        return pa.RecordBatch.from_pydict(out, schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (cut(part) for batch in batches for part in byte_slices(batch, ENCODED_BYTES))

    ship_package(docs.sparkSession)
    id_type = "long" if dict(docs.dtypes)["doc_id"] == "bigint" else "string"
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    arrow = arrow_schema(schema)
    names = arrow.names
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """A bin number per piece: longest pieces first, each where the least room remains."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0  # bit g is set if a bin with g left exists
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if fitting := some >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[gap].pop()
            if not open_bins[gap]:
                some ^= 1 << gap
        else:
            gap, chosen = room, n_bins
            n_bins += 1
        bins[i] = chosen
        open_bins[gap - length].append(chosen)
        some |= 1 << (gap - length)
    return bins


def local_search(lengths: np.ndarray, bins: np.ndarray, room: int) -> np.ndarray:
    """Bin numbers after exchanges that fill fuller bins from emptier ones.

    From the emptiest bin on, each of its pieces moves to the fullest bin it fits in, or it (or
    two of them) changes places with a shorter piece elsewhere.  Each step increases the sum of
    squared fills, so the search ends: when no exchange is left in any bin, or when no smaller
    number of bins could hold the pieces.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // room)
    members = pd.Series(np.arange(len(bins))).groupby(bins).indices
    content = {b: set(m.tolist()) for b, m in members.items()}

    def shift(piece: int, source: int, target: int) -> None:
        content[source].remove(piece)
        content[target].add(piece)
        fill[source] -= lengths[piece]
        fill[target] += lengths[piece]
        bins[piece] = target

    def exchange(source: int, given: tuple[int, ...]) -> bool:
        """Give pieces of ``source`` for a shorter one, or for none."""
        size = int(lengths[list(given)].sum())
        fits = np.flatnonzero((room - fill >= size) & (fill > fill[source] - size) & (fill > 0))
        fits = fits[fits != source]
        if len(fits):
            target = int(fits[np.argmax(fill[fits])])
            for piece in given:
                shift(piece, source, target)
            return True
        gain = size - lengths
        fits = np.flatnonzero((gain > 0) & (room - fill[bins] >= gain) & (fill[bins] + gain > fill[source]) & (bins != source))
        if not len(fits):
            return False
        back = int(fits[np.argmax(gain[fits])])
        target = int(bins[back])
        for piece in given:
            shift(piece, source, target)
        shift(back, target, source)
        return True

    def exchanges(source: int) -> Iterable[tuple[int, ...]]:
        """Single pieces of a bin, longest first, then two at a time; one choice of each total length."""
        alike: dict[int, list[int]] = {}
        for piece in sorted(content[source]):
            alike.setdefault(int(lengths[piece]), []).append(piece)
        own = [piece for size in sorted(alike, reverse=True) for piece in alike[size][:2]]
        choices: dict[int, tuple[int, ...]] = {}
        for given in chain(combinations(own, 1), combinations(own, 2)):
            choices.setdefault(sum(int(lengths[piece]) for piece in given), given)
        return choices.values()

    changed = True
    while changed:
        changed = False
        for source in np.argsort(fill, kind="stable").tolist():
            if np.count_nonzero(fill) <= least:
                return bins
            while 0 < fill[source] < room and any(exchange(source, given) for given in exchanges(source)):
                changed = True
    return bins


def _pack_group(room: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        lengths = group["length"].to_numpy()
        if group["bin"].isna().any():
            bins = best_fit(lengths, room)
            names = group["row"].groupby(bins).min().to_numpy()  # a bin is named after its first piece
        else:
            bins, names = pd.factorize(group["bin"].astype("int64"))
            names = np.asarray(names)
        group["bin"] = names[local_search(lengths, bins, room)]
        return group
    return pack


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's place in its sequence, to ``pieces``.

    Needs a column ``length`` between 1 and ``length``; all other columns are kept.  An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "packing")
    pieces = scratch.keep(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    plan = pieces.select(F.col("_row").alias("row"), F.col("length").cast("long").alias("length"),
                         F.lit(None).cast("long").alias("bin"))
    done, n_bins, deal = [], None, 0
    while True:
        # whole bins are dealt, so a group can only lower their number
        n_groups = max(1, -(-plan.count() // GROUP_PIECES))
        group = F.pmod(F.xxhash64(F.coalesce("bin", "row"), F.lit(deal)), F.lit(n_groups))
        plan = scratch.keep(plan.withColumn("part", group).groupBy("part")
                            .applyInPandas(_pack_group(length), "row long, length long, bin long, part long")
                            .drop("part"), f"deal{deal}")
        fills = plan.groupBy("bin").agg(F.sum("length").alias("fill"))
        now = fills.count()
        if n_groups == 1 or n_bins is not None and n_bins - now <= now // 10_000:
            break
        if n_bins is None:
            full = fills.where(F.col("fill") == length).select("bin")
            done.append(plan.join(full, "bin", "left_semi").select("row", "length", "bin"))
            plan = scratch.keep(plan.join(full, "bin", "left_anti").select("row", "length", "bin"), "open")
            now -= full.count()
        n_bins, deal = now, deal + 1
    for part in done:
        plan = plan.select("row", "length", "bin").unionByName(part)
    before = W.partitionBy("bin").orderBy("row").rowsBetween(W.unboundedPreceding, -1)
    places = plan.select("row", F.col("bin").alias("sequence_id"),
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(places, F.col("_row") == F.col("row")).drop("_row", "row")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                   with_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``length`` tokens as it can.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Repeated rows are packed as often
    as they occur, and an empty table gives no rows.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and with
    ``with_ids`` the token ids of each piece.
    """
    return pack_pieces(document_pieces(docs, tokenizer, length, with_ids=with_ids), length)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
