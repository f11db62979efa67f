"""String cleaning as native Spark column expressions.

All of these run inside the JVM (``regexp_replace`` / ``regexp_extract`` are code
generated), so the cleaning steps of the corpus build never leave whole-stage codegen.

White space follows Python's ``str.isspace`` (the build strips with Python), which is
wider than Java's ``\\s`` and Spark's ``trim``: U+0009-U+000D, U+001C-U+0020, U+0085
and every Unicode separator (Zs, Zl, Zp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space as a Java character class.
WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Characters Python's str.splitlines() breaks on; the build deletes them.
LINE_BREAKS = r"[\n\x0b\x0c\r\x1c\x1d\x1e\x85\x{2028}\x{2029}]"

# The six ordered bracket deletions of the build's text scrubber:
# empty (), () holding ';' or ',', () holding 'Fig', () holding 'al',
# empty [], [] holding ';' or ','.  Groups end at the first closing bracket.
BRACKET_RULES = (
    r"\(" + WS + r"*\)",
    r"\((?=[^)]*?[;,])[^)]*+\)",
    r"\((?=[^)]*?Fig)[^)]*+\)",
    r"\((?=[^)]*?al)[^)]*+\)",
    r"\[" + WS + r"*\]",
    r"\[(?=[^\]]*?[;,])[^\]]*+\]",
)

# First sentence start (position 0 or after ". ") whose first non-space character
# is an uppercase letter; group 1 is the text from that letter on.
SENTENCE_START = r"(?s)(?:^|\. )" + WS + r"*(\p{IsUppercase}.*)"

PREFIX_CHARS = 128


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove white space (as Python's str.strip) at both ends."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + r"+\z", "")


def linebreak_strip(c) -> Column:
    """Delete line-break characters without inserting anything, then strip both ends."""
    return py_strip(F.regexp_replace(_col(c), LINE_BREAKS, ""))


def bracket_scrub(c) -> Column:
    """Apply the six bracket deletions once each, in order."""
    out = _col(c)
    for pattern in BRACKET_RULES:
        out = F.regexp_replace(out, pattern, "")
    return out


def leading_fragment_trim(c) -> Column:
    """Drop leading sentence fragments until a sentence starts with an uppercase letter."""
    return F.regexp_extract(_col(c), SENTENCE_START, 1)


def clean_text(c) -> Column:
    """The build's string cleaning: breaks out, brackets scrubbed, fragments trimmed, ends stripped."""
    return py_strip(leading_fragment_trim(bracket_scrub(linebreak_strip(c))))


def text_prefix(c, n: int = PREFIX_CHARS) -> Column:
    """The first ``n`` code points (the whole text when shorter)."""
    return F.substring(_col(c), 1, n)


def _count_matches(c: Column, char_class: str) -> Column:
    return F.length(c) - F.length(F.regexp_replace(c, char_class, ""))


def json_line_size(c) -> Column:
    """Byte length of ``{"text": <c as ASCII JSON>}`` without the newline.

    Computed from character classes so the size (used to pack shards) never leaves
    the JVM: printable ASCII costs 1 byte, '"', '\\\\' and the five named controls 2,
    other controls and BMP characters above U+007F 6 (\\uxxxx), supplementary
    characters 12 (a surrogate pair), U+007F 1; the wrapper adds 12.
    """
    text = _col(c)
    named = _count_matches(text, r"[\"\\\n\r\t\x08\x0c]")
    other_ctrl = _count_matches(text, r"[\x00-\x07\x0b\x0e-\x1f]")
    bmp = _count_matches(text, r"[\x{80}-\x{FFFF}]")
    supplementary = _count_matches(text, r"[\x{10000}-\x{10FFFF}]")
    return (F.lit(12) + F.length(text) + named + F.lit(5) * other_ctrl
            + F.lit(5) * bmp + F.lit(11) * supplementary).cast("bigint")
