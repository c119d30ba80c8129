"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.filesystem import escape_glob, resolve_hadoop_path


def new_shared_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="estate-analytics-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchDir:
    """A temporary directory for results that a job reuses, deleted when the context exits.

    A materialized result survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics for deciding whether to broadcast it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_shared_temp_path(spark, "scratch")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        filesystem, scratch_path = resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(scratch_path, True)

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the DataFrame as Parquet in the scratch directory and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def keep_all(self, dfs: Iterable[DataFrame]) -> list[DataFrame]:
        """Materialize several independent DataFrames in parallel."""
        return run_in_parallel(self._spark, [partial(self.keep, df) for df in dfs])
