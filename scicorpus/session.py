"""Session helpers.

Jobs never create their own session; callers hand one in.  ``build_session`` is a
convenience for scripts and tests: it switches on adaptive query execution (runtime
coalescing, skew-join splitting and broadcast conversion by measured size), keeps
streaming state in RocksDB and keeps the web UI off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # streaming state (seen archive entries, per-path winners) grows with the input; RocksDB
    # keeps it on local disk of the executors instead of in their heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "scicorpus",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: bytes of rows that go to a Python worker at once; its memory grows with them, not with the table
PYTHON_BATCH_BYTES = "4m"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_python_batches(spark: SparkSession) -> bool:
    """Send rows to Python in small batches, unless the session has a limit of its own.

    Articles are long, and a worker holds several forms of each text of a batch.  Returns whether
    the limit was set here, for ``lift_python_batches``.
    """
    if spark.conf.get(_BATCH_KEY, None) is not None:
        return False
    spark.conf.set(_BATCH_KEY, PYTHON_BATCH_BYTES)
    return True


def lift_python_batches(spark: SparkSession) -> None:
    spark.conf.unset(_BATCH_KEY)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Deployments that install the package on every node do not need this; for a plain
    checkout the package is zipped in memory, written below the job output root (shared
    storage on a cluster) and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    from .storage import output_root

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("scicorpus", os.path.relpath(full, pkg_dir)))
    target = f"{output_root(spark)}/_lib/{app}/scicorpus.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
