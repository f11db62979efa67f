"""From raw documents to packed training sequences.

Each stage gets the documents that the stage before it kept, as written to Parquet, and returns
those it keeps itself; the last one returns the packed pieces.

    python -c "import corpus_pipeline"   # then corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scicorpus.llm import exact_dedup, host_rules, mixing, packing, simhash
from scicorpus.llm.tables import Scratch, documents, tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by themselves or through their host."""
    return host_rules.drop_rejected(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens, with the token ids to train on."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near-duplicates", near_copies),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage{i}")
    return docs
