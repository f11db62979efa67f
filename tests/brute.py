"""Plain-Python statements of what the corpus-line jobs compute, used as test references.

They run on the driver over small test tables only and share no code with the Spark
implementation apart from the strict JSON line classifier.
"""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from scicorpus.functions.jsonl import classify_line

LINE_BREAKS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85  "


def corpus_lines(folder: str):
    table = pq.read_table(os.path.join(folder, "corpus_lines.parquet")).to_pylist()
    seen = {}
    for row in table:
        seen[(row["shard"], row["line_no"])] = row["line"]
    return [(s, n, line) for (s, n), line in sorted(seen.items())]


def classified(folder: str):
    return [(s, n, line, *classify_line(line)) for s, n, line in corpus_lines(folder)]


def string_texts(folder: str):
    return [(s, n, text) for s, n, line, status, extra, has, text in classified(folder)
            if status in ("ok", "empty_text")]


def has_text_rows(folder: str):
    return [(s, n, text) for s, n, line, status, extra, has, text in classified(folder) if has]


def batch_and_number(shard: str):
    m = re.match(r"^(.*)_(\d+)\.jsonl$", shard)
    return m.group(1), int(m.group(2))


def linebreak_strip(text: str) -> str:
    return "".join(ch for ch in text if ch not in LINE_BREAKS).strip()


def delete_groups(text: str, pair: str, unwanted) -> str:
    """Delete each bracket group, up to the next closing bracket, whose content is unwanted."""
    out, at = "", 0
    while at < len(text):
        end = text.find(pair[1], at) if text[at] == pair[0] else -1
        if end >= 0 and unwanted(text[at + 1:end]):
            at = end + 1
        else:
            out += text[at]
            at += 1
    return out


def bracket_scrub(text: str) -> str:
    def empty(content):
        return not content.strip()

    def listed(content):
        return ";" in content or "," in content

    text = delete_groups(delete_groups(text, "()", empty), "()", listed)
    text = delete_groups(delete_groups(text, "()", lambda c: "Fig" in c), "()", lambda c: "al" in c)
    return delete_groups(delete_groups(text, "[]", empty), "[]", listed)


def leading_fragment_trim(text: str) -> str:
    starts = [0] + [i + 2 for i in range(len(text) - 1) if text[i:i + 2] == ". "]
    for start in starts:
        rest = text[start:].lstrip()
        if rest and rest[0].isupper():
            return rest
    return ""


def clean_text(text: str) -> str:
    return leading_fragment_trim(bracket_scrub(linebreak_strip(text))).strip()


def encode_line(text: str) -> str:
    out = []
    named = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}
    for ch in text:
        code = ord(ch)
        if ch in named:
            out.append(named[ch])
        elif code < 0x20 or (0x7F < code <= 0xFFFF):
            out.append("\\u%04x" % code)
        elif code > 0xFFFF:
            v = code - 0x10000
            out.append("\\u%04x\\u%04x" % (0xD800 + (v >> 10), 0xDC00 + (v & 0x3FF)))
        else:
            out.append(ch)
    return '{"text": "' + "".join(out) + '"}'


def next_fit(sizes, cap):
    shard, total, out = 0, 0, []
    for size in sizes:
        if total + size > cap:
            shard += 1
            total = 0
        out.append(shard)
        total += size
    return out


def readable_text(xml: str):
    """Readable rendering of a decoded article with a DOM walk (None if not well-formed)."""
    from xml.dom import minidom
    from xml.parsers.expat import ExpatError

    try:
        doc = minidom.parseString(xml.encode("utf-8"))
    except ExpatError:
        return None
    wrap = {"p": (" ", ""), "bold": (" ", ""), "sec": (" ", "\n"), "title": (" ", "\n")}
    drop = {"xref", "fig", "table-wrap", "inline-formula", "disp-formula"}

    def render(node):
        out = []
        for child in node.childNodes:
            if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
                out.append(child.data)
            elif child.nodeType == child.ELEMENT_NODE:
                name = child.tagName if child.namespaceURI is None else None
                if name in drop:
                    continue
                pre, post = wrap.get(name, ("", ""))
                out.append(pre + render(child) + post)
        return "".join(out)

    def plain(el, name):
        return el.nodeType == el.ELEMENT_NODE and el.namespaceURI is None and el.tagName == name

    root = doc.documentElement
    abstracts, bodies = [], []
    stack = [root]
    while stack:
        el = stack.pop()
        parent = el.parentNode
        if plain(el, "abstract") and parent is not None and plain(parent, "article-meta") \
                and parent.parentNode is not None and plain(parent.parentNode, "front"):
            abstracts.append(el)
        if plain(el, "body") and el is not root:
            bodies.append(el)
        stack.extend(c for c in reversed(el.childNodes) if c.nodeType == c.ELEMENT_NODE)
    a = leading_fragment_trim(bracket_scrub(" ".join(render(e) for e in abstracts)))
    b = leading_fragment_trim(bracket_scrub(" ".join(render(e) for e in bodies)))
    return (a + " " + b).strip()
