"""JSON Lines helpers that run inside Spark tasks.

Published corpus lines must be checked strictly (RFC 8259: one complete JSON value,
no NaN/Infinity, no single quotes, no trailing text), and Spark's JSON reader is
lenient about several of those.  The check is a small per-row helper around Python's
C-accelerated ``json`` module, shipped to executors as an Arrow-batched pandas UDF.

``encode_text_line`` is the byte-exact writer form of a record: ``{"text": "..."}`` with
only ASCII characters, lowercase ``\\uxxxx`` escapes and U+007F left raw.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUSES = ("ok", "empty_text", "null_text", "no_text", "not_string", "malformed")

PARSED_LINE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("extra_fields", T.IntegerType()),
    T.StructField("has_text", T.BooleanType()),
    T.StructField("text", T.StringType()),
])


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


# integers of any length are valid; only their presence matters here
_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]]|[^"{}\[\]]+|"', re.DOTALL)


def _decode(line: str):
    """The value of a JSON text.  Nesting too deep for the decoder is checked level by level."""
    try:
        return _DECODER.decode(line)
    except RecursionError:
        pass
    levels: list[list[str]] = [[]]
    for token in _TOKEN.findall(line):
        if token in ("{", "["):
            levels.append([token])
        elif token not in ("}", "]"):
            levels[-1].append(token)
        elif len(levels) == 1:
            raise ValueError("a bracket closes nothing")
        else:
            inner = "".join(levels.pop()) + token
            if len(levels) > 1:
                _DECODER.decode(inner)
                inner = "0"  # stands for the value just checked
            levels[-1].append(inner)
    if len(levels) > 1:
        raise ValueError("a bracket is not closed")
    return _DECODER.decode("".join(levels[0]))


def _utf8_safe(text: str) -> str:
    """Replace lone surrogates (legal as JSON escapes) with U+FFFD."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def classify_line(line):
    """(status, extra_fields, has_text, text) of one raw JSONL line."""
    if line is None:
        return ("malformed", None, False, None)
    try:
        value = _decode(line)
    except ValueError:
        return ("malformed", None, False, None)
    if not isinstance(value, dict):
        return ("malformed", None, False, None)
    has_text = "text" in value
    extra = len(value) - (1 if has_text else 0)
    if not has_text:
        return ("no_text", extra, False, None)
    text = value["text"]
    if text is None:
        return ("null_text", extra, True, None)
    if not isinstance(text, str):
        return ("not_string", extra, True, None)
    if text == "":
        return ("empty_text", extra, True, "")
    return ("ok", extra, True, _utf8_safe(text))


@F.pandas_udf(PARSED_LINE)
def parse_line_udf(lines: pd.Series) -> pd.DataFrame:
    rows = [classify_line(line) for line in lines]
    return pd.DataFrame(rows, columns=["status", "extra_fields", "has_text", "text"]).astype(
        {"extra_fields": "Int32"})


_ESCAPED_DEL = re.compile(r"(?<!\\)((?:\\\\)*)\\u007f")


def encode_text_line(text: str) -> str:
    """``{"text": ...}`` as the corpus writer emits it (ASCII JSON, U+007F raw)."""
    out = json.dumps({"text": text})
    if "\\u007f" in out:
        out = _ESCAPED_DEL.sub(lambda m: m.group(1) + "\x7f", out)
    return out


@F.pandas_udf(T.StringType())
def encode_text_line_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else encode_text_line(t) for t in texts], dtype=object)
