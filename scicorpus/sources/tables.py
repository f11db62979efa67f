"""Reading the input tables.

The job inputs are Parquet tables in one folder, one ``<name>.parquet`` per table:
``oa_members`` (archive members), ``oa_file_lists`` (file-list CSV lines),
``corpus_lines`` (lines of published JSONL shards) and ``stop_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: bytes of files that a micro-batch of a stream takes at most; one file at least
MICRO_BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str):
    """The same table as an append-only file stream.

    Micro-batches are bounded by ``MICRO_BATCH_BYTES``, not by a number of files: each costs a
    round of jobs whatever its size, so many small files are taken together.  A table stored as a
    single file is streamed from its parent folder with a name filter.
    """
    path = table_path(root, name)
    schema = read_table(spark, root, name).schema
    reader = (spark.readStream.format("parquet").schema(schema)
              .option("maxBytesPerTrigger", MICRO_BATCH_BYTES))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root.rstrip("/"))
