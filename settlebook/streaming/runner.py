"""Helpers for streaming queries that can be stopped at any point and resumed from a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from settlebook.functions.dates import EXACT_JSON_TIMES
from settlebook.operators.unions import union_all
from settlebook.runtime.scratch import scratch_scope
from settlebook.sources.schemas import MONEY
from settlebook.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that maintains it."""

    read: Callable[[], DataFrame]
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Wait for the query to terminate and read the table, propagating any query failure."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the query. Restarting the job resumes it from its checkpoint."""
        self.query.stop()


def start(
    writer: DataStreamWriter, name: str, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or runs until caught up if none is given.

    State grows with the ledger, so it is stored on disk in RocksDB unless the session already
    configures a state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger)
    writer = writer.option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
    conf = warehouse.spark.conf
    if conf.get(_STATE_PROVIDER_CONF, None):
        return writer.start()
    conf.set(_STATE_PROVIDER_CONF, _ROCKSDB_STATE_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_PROVIDER_CONF)


def batch_writer(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch's new or updated rows and ID."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` so that each batch is fully evaluated exactly once and cached for reuse.

    A stateful stream needs this to commit its state, even when `handler` skips a replayed batch.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return process_cached_batch


class MultiplexedStream:
    """A union of streams, tagged by source, that advance under a single checkpoint."""

    def __init__(self, *streams: DataFrame) -> None:
        self._columns = [stream.columns for stream in streams]
        tagged = (
            stream.withColumn("_source", lit(i)) for i, stream in enumerate(streams)
        )
        self.stream = union_all(tagged, fill_missing=True)

    def split(self, batch_df: DataFrame) -> list[DataFrame]:
        """Split a micro-batch into one DataFrame per source stream."""
        return [
            batch_df.filter(col("_source") == i).select(*columns)
            for i, columns in enumerate(self._columns)
        ]


def record_digest(schema: StructType) -> Column:
    """Return a SHA-256 row hash over the columns in `schema`."""
    # Adding zero normalizes -0.0 to 0.0 so that both amounts have the same hash.
    values = [col(f.name) + 0.0 if f.dataType == MONEY else f.name for f in schema]
    return unhex(sha2(to_json(struct(*values), EXACT_JSON_TIMES), 256))


def deduplicate_stream(stream: DataFrame, dedup_key: Column) -> DataFrame:
    """Deduplicate rows by `dedup_key` across all batches, storing only the key as state."""
    return (
        stream.withColumn("_identity", dedup_key)
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )
