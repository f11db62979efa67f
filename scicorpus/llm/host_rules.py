"""Quality rules judged per host.

A single document says little about the site it came from, so each rule's failures are
counted per host (the ``source`` column) and turned into a failure rate.  Hosts with few
documents have unreliable rates: each rate is shrunk towards the corpus by a beta prior that
is itself estimated from how much the hosts differ.  Hosts whose shrunk rate stays above a
limit are rejected, and the verdict is joined back to their documents.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Scratch, documents, map_batches, text_or_empty, with_row_keys

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: a host goes when more than this share of its documents is expected to fail one rule
MAX_HOST_RATE = 0.8

SYMBOLS = b"#*$%&|<>"

#: what fails each rule; the first two also fail the document itself
RULES = {
    "short": F"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "copied_lines": "4 * n_dup_lines > n_words",
}


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated 3-word windows.

    Words are runs of characters other than space, tab, line breaks, form feed and vertical
    tab, which is how ``bytes.split`` divides UTF-8 text.
    """
    data = text.encode()
    words = data.split()
    n_words = len(words)
    white = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    n_repeat = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        covered = bytearray(n_words)
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered[i:i + 3] = b"\1\1\1"
        n_repeat = sum(covered)
    return n_words, len(text) - white, n_symbols, len(lines) - len(set(lines)), n_repeat


def document_facts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts that the rules need, one row per row of ``docs``."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def count(batch: dict[str, list]) -> dict[str, list]:
        counts = [text_counts(text) for text in batch["text"]]
        columns = zip(*counts, strict=True) if counts else [[] for _ in names]
        return {"doc_id": batch["doc_id"], "source": batch["source"]} | dict(zip(names, map(list, columns), strict=True))

    kinds = {"bigint": "long", "int": "int"}
    id_type = kinds.get(dict(docs.dtypes)["doc_id"], "string")
    return map_batches(docs.select("doc_id", F.col("source").cast("string").alias("source"), text_or_empty().alias("text")),
                       count, f"doc_id {id_type}, source string, " + ", ".join(f"{n} long" for n in names))


def failed(rule: str) -> Column:
    return F.expr(RULES[rule])


def host_verdicts(facts: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``source, n_docs``, the shrunk failure rate of each rule, and ``host_kept``.

    For each rule the prior Beta(a, b) has the corpus failure rate as its mean and the spread
    of the hosts' rates beyond chance as its variance (method of moments); a host with k
    failures in n documents has the rate (k + a) / (n + a + b).
    """
    hosts = facts.groupBy("source").agg(
        F.count("*").alias("n_docs"), *(F.count_if(failed(rule)).alias(rule) for rule in RULES))
    moments = hosts.agg(
        F.sum("n_docs").alias("n"), F.count("*").alias("hosts"), F.sum(F.pow("n_docs", F.lit(2))).alias("nn"),
        *(F.sum(rule).alias(rule) for rule in RULES),
        *(F.sum(F.col(rule) * F.col(rule) / F.col("n_docs")).alias(f"{rule}_kk") for rule in RULES)).first()
    rates = {rule: F.lit(0.0) for rule in RULES}
    for rule in RULES if moments.n else ():
        a, b = beta_prior(moments.n, moments.nn, moments.hosts, moments[rule], moments[f"{rule}_kk"])
        rates[rule] = (F.col(rule) + F.lit(a)) / (F.col("n_docs") + F.lit(a + b))
    return hosts.select("source", "n_docs", *(rate.alias(f"{rule}_rate") for rule, rate in rates.items()),
                        (F.greatest(*rates.values()) <= max_rate).alias("host_kept"))


def beta_prior(n: float, nn: float, hosts: int, failures: float, kk: float) -> tuple[float, float]:
    """Parameters of the beta prior from sums over hosts.

    n: documents, nn: squared documents per host, kk: squared failures over documents.
    """
    mean = (failures + 0.5) / (n + 1)  # never exactly 0 or 1
    between = kk - failures * failures / n  # weighted spread of the hosts' rates
    spread = (between - (hosts - 1) * mean * (1 - mean)) / max(n - nn / n - (hosts - 1), 1e-9)
    share = min(max(spread / (mean * (1 - mean)), 1e-4), 0.5)  # 1 / (a + b + 1)
    strength = 1 / share - 1
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The counts of each document, whether it fails by itself, and the final verdict.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A null text has no
    words and fails.  Documents without a source count as one host.  Repeated rows are judged
    alike, and an empty table gives no rows.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, host_kept``.
    """
    scratch = Scratch(docs.sparkSession, "host-rules")
    facts = scratch.keep(document_facts(docs), "facts")
    hosts = scratch.keep(host_verdicts(facts, max_rate).select(F.col("source").alias("host"), "host_kept"), "hosts")
    base_failed = failed("short") | failed("repetitive")
    return (facts.join(hosts, F.col("source").eqNullSafe(F.col("host")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & F.col("host_kept")).alias("kept"),
                    "host_kept"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns kept.

    Each row is judged by itself, also where rows share a ``doc_id`` or have none.
    """
    rows = with_row_keys(docs)
    rejected = judge_documents(rows.select(F.col("_row").alias("doc_id"), "text", "source")).where("not kept")
    return rows.join(rejected.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def host_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts for the documents table."""
    return judge_documents(documents(spark, tables_dir))
