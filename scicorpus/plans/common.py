"""Shared job plumbing: write a result once, drop this run's scratch, return a re-read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import lift_python_batches, limit_python_batches, ship_package
from ..storage import delete_path, job_dir, scratch_dir


class JobRun:
    """Output and scratch folders of one run of one job; until ``cleanup``, rows go to Python in small batches."""

    def __init__(self, spark: SparkSession, name: str, out_dir: str | None = None):
        ship_package(spark)
        self.spark = spark
        self.limits_batches = limit_python_batches(spark)
        self.name = name
        self.id = uuid.uuid4().hex[:12]
        self.out = job_dir(spark, name, out_dir)
        self.scratch = scratch_dir(spark, name)

    def path(self, sub: str) -> str:
        return f"{self.out}/{sub}"

    def own(self, sub: str) -> str:
        """A folder that only this run writes, so results of earlier runs stay as they are."""
        return f"{self.out}/runs/{self.id}/{sub}"

    def tmp(self, sub: str) -> str:
        return f"{self.scratch}/{sub}"

    def finish(self, df: DataFrame, sub: str = "result", columns: list[str] | None = None) -> DataFrame:
        """Write ``df`` to this run's own ``sub``, remove its scratch, read the result back."""
        path = self.own(sub)
        df.write.parquet(path)
        self.cleanup()
        out = self.spark.read.parquet(path)
        return out.select(*columns) if columns else out

    def cleanup(self) -> None:
        delete_path(self.spark, self.scratch)
        if self.limits_batches:
            lift_python_batches(self.spark)
            self.limits_batches = False
