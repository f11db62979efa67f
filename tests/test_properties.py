"""Properties checked on generated inputs: each native or distributed step against its plain rule."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from scicorpus.functions import text as T
from scicorpus.functions.jsonl import encode_text_line

SPARK_SETTINGS = settings(max_examples=12, deadline=None,
                          suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])

# Letters of both cases (Latin, accented, Greek), digits, brackets, separators of the
# scrub rules, and white space and line breaks beyond ASCII.
CLEANING_ALPHABET = list("abcxyzABCXYZéÉωΩ01 .,;:()[]\n\r\t\x0b\x0c\x85\xa0 　") + ["Fig", "al", ". "]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["o"] for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


@SPARK_SETTINGS
@given(st.lists(st.lists(st.sampled_from(CLEANING_ALPHABET), max_size=30).map("".join), min_size=1, max_size=40))
def test_native_cleaning_equals_python_rules(spark, texts):
    assert _apply(spark, T.clean_text, texts) == [brute.clean_text(t) for t in texts]
    assert _apply(spark, T.bracket_scrub, texts) == [brute.bracket_scrub(t) for t in texts]


@SPARK_SETTINGS
@given(st.lists(st.text(max_size=40), min_size=1, max_size=40))
def test_native_line_size_equals_encoded_bytes(spark, texts):
    assert _apply(spark, T.json_line_size, texts) == [len(encode_text_line(t).encode()) for t in texts]
