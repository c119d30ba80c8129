"""Read tables as streams and apply each micro-batch to a target table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estate_analytics.entities import Entity
from estate_analytics.session import default_settings, get_shuffle_partitions
from estate_analytics.sinks.filesystem import (
    list_folders_with_file,
    escape_glob,
    resolve_hadoop_path,
)
from estate_analytics.sinks.warehouse import Table
from estate_analytics.sources.tables import Source, conform_to_schema, resolve_location

# Split a large backlog into micro-batches, so an interruption loses only the in-flight batch.
FILES_PER_BATCH = 10_000

# State that is never evicted must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHECKPOINT_FOLDER = "_checkpoint"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame, its target table, and the function that applies each micro-batch.

    ``apply`` must write ``table`` last, using the batch id as the version. Set ``is_polled`` for
    sources that do not support the ``availableNow`` trigger, to poll until there is no new data.
    """

    rows: DataFrame
    table: Table
    apply: Callable[[DataFrame, int], None]
    is_polled: bool = False


def read_stream(
    spark: SparkSession, source: Source, entity: Entity, files_per_batch: int
) -> DataFrame:
    """Stream the entity's Parquet files, or use the streaming DataFrame supplied for it."""
    location = resolve_location(source, entity)
    if isinstance(location, DataFrame) and location.isStreaming:
        return conform_to_schema(location, entity)
    if not isinstance(location, str | PathLike):
        raise TypeError(
            f"{entity.name} must come from a folder or a streaming DataFrame"
        )
    reader = spark.readStream.schema(entity.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    filesystem, path = resolve_hadoop_path(spark, f"{location}/{entity.name}.parquet")
    if filesystem.getFileStatus(path).isDirectory():
        reader = reader.option("basePath", path.toString())
    # Use a glob pattern, since a plain path must be a directory and cannot be a single file.
    pattern = f"{escape_glob(str(location))}/{{{entity.name}.parquet}}"
    return conform_to_schema(reader.parquet(pattern), entity)


def run_flows(spark: SparkSession, flows: list[Flow], interval: str | None) -> None:
    """Process all available data and return, or run until stopped if ``interval`` is set."""
    queries: list[StreamingQuery] = []
    try:
        with default_settings(spark, _get_stream_config(spark)):
            for flow in flows:
                queries.append(_start_query(spark, flow, interval))
        for flow, query in zip(flows, queries, strict=True):
            if flow.is_polled and not interval:
                query.processAllAvailable()
                query.stop()
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _get_stream_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store and shuffle settings for streaming queries.

    The state partition count is fixed on first start, so use one partition per core, or more on a
    cluster that may scale out.
    """
    sc = spark.sparkContext
    num_partitions = sc.defaultParallelism
    if not sc.master.startswith("local"):
        num_partitions = max(num_partitions, get_shuffle_partitions(spark))
    return {
        **_ROCKSDB_STATE_CONFIG,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _start_query(
    spark: SparkSession, flow: Flow, interval: str | None
) -> StreamingQuery:
    table = flow.table
    if table.versions() and _CHECKPOINT_FOLDER not in list_folders_with_file(
        spark, table.path, "offsets"
    ):
        raise FileExistsError(
            f"{table.path} holds a table that this stream did not write"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_number():
            # The batch is already committed to the table, but Spark must still rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            flow.apply(batch_df, batch_id)

    interval = interval or (f"{_POLL_SECONDS} seconds" if flow.is_polled else None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        flow.rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/{_CHECKPOINT_FOLDER}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
