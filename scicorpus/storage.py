"""Where jobs write, and how they cut lineage.

Every job that has to leave files behind (records, shards, cluster files, logs,
quarantine tables) writes below one output root:

1. ``spark.scicorpus.outputDir`` when the session sets it;
2. otherwise ``<spark.checkpoint.dir>/scicorpus`` - the shared folder a cluster names
   for checkpoints, so every executor can reach it;
3. otherwise ``<spark.sql.warehouse.dir>/scicorpus``.

Jobs materialise expensive intermediate results by writing Parquet there and reading
it back (``materialize``).  That cuts lineage, so a lost executor costs one stage, not a
recomputation of the whole plan, and it lets the returned DataFrame be re-read cheaply.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.scicorpus.outputDir"


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/scicorpus"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scicorpus"


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job."""
    return (out_dir or f"{output_root(spark)}/{job}").rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for intermediate tables of one run of a job."""
    return f"{output_root(spark)}/_work/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, jpath, _ = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside ``path`` that Spark wrote to the end."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(folder.getName() for folder in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


def publish_single_files(spark: SparkSession, staging: str, target: str,
                         renames: dict[str, str]) -> None:
    """Move the single part file of each ``staging/<sub>`` folder to ``target/<name>``.

    ``renames`` maps a partition sub-folder (for example ``batch=X/shard=3``) to the final
    file name.  Only metadata moves; the data was written by the executors.  The
    sub-folders were just rewritten by an overwrite, so the names are free.
    """
    fs, _, jvm = _fs(spark, target)
    Path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(target))
    for sub, name in renames.items():
        folder = Path(f"{staging}/{sub}")
        parts = [s.getPath() for s in fs.listStatus(folder)
                 if s.isFile() and s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one data file in {staging}/{sub}, found {len(parts)}")
        dest = Path(f"{target}/{name}")
        if not fs.rename(parts[0], dest):
            raise RuntimeError(f"could not move {parts[0]} to {dest}")
