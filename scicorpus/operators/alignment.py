"""Word-by-word comparison of two renderings of one text."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_WORD = re.compile(r"\w+")
_COUNTS = StructType([StructField(name, LongType()) for name in ("words", "other_words", "lost", "moved", "added", "longest_lost")])


def compare_words(text: str, other: str) -> tuple[int, int, int, int, int, int]:
    """Words of both texts, then what happened to those of ``text`` in ``other``.

    The nth occurrence of a word is paired with its nth occurrence in the other text.  Words
    without a partner are lost.  Of the pairs, the longest sequence that is in order in both texts
    stayed in place, and the others moved.  ``added`` words of the other text have no partner.
    Last comes the longest stretch of consecutive lost words.
    """
    words, found = _WORD.findall(text), _WORD.findall(other)
    places: dict[str, deque[int]] = defaultdict(deque)
    for place, word in enumerate(found):
        places[word].append(place)
    partners = [places[word].popleft() if places.get(word) else -1 for word in words]
    ends: list[int] = []  # smallest last place of an ordered sequence, by its length
    for place in partners:
        if place >= 0:
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
    paired = sum(place >= 0 for place in partners)
    gaps = (sum(1 for _ in run) for lost, run in groupby(place < 0 for place in partners) if lost)
    return len(words), len(found), len(words) - paired, paired - len(ends), len(found) - paired, max(gaps, default=0)


@F.pandas_udf(_COUNTS)
def _compare_udf(text: pd.Series, other: pd.Series) -> pd.DataFrame:
    rows = [compare_words(a or "", b or "") for a, b in zip(text, other)]
    return pd.DataFrame(rows, columns=_COUNTS.names)


def word_losses(df: DataFrame, text_col: str, other_col: str) -> DataFrame:
    """``df`` with the counts of ``compare_words`` as columns; null texts count as empty."""
    return df.withColumn("_c", _compare_udf(F.col(text_col), F.col(other_col))).select(*df.columns, "_c.*")
