"""Materialize DataFrames to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estate_analytics.session import default_settings
from estate_analytics.sinks.scratch import ScratchDir

# Once a table is written, its upstream shuffle files are never read again and can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchDir):
    """A scratch directory for large jobs that must free shuffle files between steps."""

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().keep(df, *partition_by)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage, leaving the files in place for the returned DataFrame."""
    return Workspace(df.sparkSession).keep(df)
