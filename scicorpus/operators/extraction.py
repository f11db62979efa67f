"""Article text extraction as DataFrame operators.

The tree work (cutting sections, editing citations, pruning, flattening, rendering)
runs in one Arrow-batched pandas UDF per job, so each article is parsed once per
rendering; the string cleaning that follows (bracket scrub, leading-fragment trim,
joining and stripping) is native Spark and stays in whole-stage codegen.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from ..functions import text as T
from ..functions import xml as X


def _series(fn, values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else fn(v) for v in values], dtype=object)


@F.pandas_udf(ST.StructType([ST.StructField("abstract_xml", ST.StringType()),
                             ST.StructField("body_xml", ST.StringType()),
                             ST.StructField("recovered", ST.BooleanType())]))
def _sections_udf(xml: pd.Series) -> pd.DataFrame:
    rows = [("", "", False) if v is None else X.section_extract(v) for v in xml]
    return pd.DataFrame(rows, columns=["abstract_xml", "body_xml", "recovered"])


@F.pandas_udf(ST.StringType())
def _citation_strip_udf(markup: pd.Series) -> pd.Series:
    return _series(X.citation_strip, markup)


@F.pandas_udf(ST.StringType())
def _element_prune_udf(markup: pd.Series) -> pd.Series:
    return _series(X.element_prune, markup)


@F.pandas_udf(ST.StringType())
def _text_flatten_udf(markup: pd.Series) -> pd.Series:
    return _series(X.text_flatten, markup)


@F.pandas_udf(ST.StructType([ST.StructField("abstract", ST.StringType()),
                             ST.StructField("body", ST.StringType())]))
def _build_sections_udf(xml: pd.Series) -> pd.DataFrame:
    rows = [("", "") if v is None else X.build_sections(v) for v in xml]
    return pd.DataFrame(rows, columns=["abstract", "body"])


@F.pandas_udf(ST.StructType([ST.StructField("abstracts", ST.StringType()),
                             ST.StructField("bodies", ST.StringType())]))
def _readable_sections_udf(xml: pd.Series) -> pd.DataFrame:
    rows = []
    for v in xml:
        got = X.readable_sections(v)
        rows.append((None, None) if got is None else got)
    return pd.DataFrame(rows, columns=["abstracts", "bodies"])


def section_extract(df: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add abstract_xml, body_xml (each match with its tail, joined by ' ') and recovered."""
    return df.withColumn("_sec", _sections_udf(F.col(xml_col))).select("*", "_sec.*").drop("_sec")


def citation_strip(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, _citation_strip_udf(F.col(col)))


def element_prune(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, _element_prune_udf(F.col(col)))


def text_flatten(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, _text_flatten_udf(F.col(col)))


def _finish_section(c: Column) -> Column:
    return T.leading_fragment_trim(T.bracket_scrub(c))


def article_text(df: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add abstract, body and text exactly as the corpus build computes them."""
    parts = df.withColumn("_s", _build_sections_udf(F.col(xml_col)))
    parts = (parts.withColumn("abstract", _finish_section(F.col("_s.abstract")))
                  .withColumn("body", _finish_section(F.col("_s.body"))).drop("_s"))
    return parts.withColumn("text", T.py_strip(F.concat_ws(" ", "abstract", "body")))


def readable_text(df: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add ``text``: abstracts and bodies rendered by per-tag rules (null if not well-formed)."""
    parts = df.withColumn("_r", _readable_sections_udf(F.col(xml_col)))
    text = T.py_strip(F.concat(_finish_section(F.col("_r.abstracts")), F.lit(" "),
                               _finish_section(F.col("_r.bodies"))))
    return parts.withColumn("text", text).drop("_r")
