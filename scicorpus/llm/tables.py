"""Input tables, intermediate tables and Arrow batches shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from ..storage import delete_path, materialize, scratch_dir

#: the white space that separates words, as a character class for regular expressions
WHITE_SPACE = "[\\x20\\x09-\\x0D]"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def utf8(name: str = "text") -> Column:
    """The text as UTF-8 bytes; a null text is empty."""
    return text_or_empty(name).cast("binary")


def map_batches(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]],
                schema: str) -> DataFrame:
    """Run ``function`` on the columns of each Arrow batch (as lists) inside Spark tasks."""
    ship_package(df.sparkSession)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                out = function({n: part.column(i).to_pylist() for i, n in enumerate(names)})
                yield pa.RecordBatch.from_pydict(out, schema=arrow)

    arrow = arrow_schema(schema)
    return df.mapInArrow(run, schema)


def byte_slices(batch: pa.RecordBatch, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``most`` bytes, so that long texts don't pile up as objects."""
    step = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
          "array<long>": pa.list_(pa.int64())}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema string such as ``doc_id long, text string``."""
    return pa.schema([(name, _ARROW[kind]) for name, kind in
                      (field.split() for field in schema.split(","))])


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, 128 bits of hash over all columns.

    Ids may be null or repeated; only rows that are equal in all columns share a key, and a row
    has the same one each time it is read.
    """
    values = [value for name in docs.columns for value in (F.col(name).isNull(), F.col(name))]
    return docs.withColumn("_row", F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (0, 1))))


def pick_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``rows`` for each row of ``chosen``, whose ``_n`` says how many equal ones there are."""
    joined = rows.join(chosen, "_row")
    return joined.where("_n = 1").unionByName(joined.where("_n > 1").dropDuplicates(["_row"]))


class Scratch:
    """Intermediate tables of one run, in a folder of its own on shared storage.

    Writing them cuts lineage: a lost executor costs the tasks it ran, not the whole plan.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove one table that this run wrote and no longer reads."""
        delete_path(self.spark, f"{self.root}/{name}")
