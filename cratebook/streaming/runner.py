"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cratebook.session import unless_set
from cratebook.sinks.stored_table import LoadId, StoredTable

BatchHandler = Callable[[DataFrame, LoadId], None]

# Use RocksDB to keep state that is never evicted by a watermark on disk, off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningStream(NamedTuple):
    """A started streaming query. `result()` reads its output as of the last completed batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output, or raise its error on failure."""
        self.query.awaitTermination()
        return self.result()


def start(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with the given trigger `interval`, such as "1 minute".

    Without an interval, the query processes all available data and stops. The checkpoint is
    stored next to the target table.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with unless_set(spark, _ROCKSDB_STATE_CONF):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{table_path}.checkpoint"
        )


def start_table_stream(
    stream_df: DataFrame,
    table: StoredTable,
    batch_handler: BatchHandler,
    interval: str | None,
) -> RunningStream:
    """Start a query that writes each micro-batch of `stream_df` to `table` via `batch_handler`.

    Spark replays an incomplete batch with the same batch ID, so stored tables can detect replays.
    A query that has lost its checkpoint restarts at batch 0 with a new query ID, and so fails.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(
            batch_df, LoadId("stream", batch_id, counter=f"stream {query_id}")
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return RunningStream(
        start(stream_df.sparkSession, writer, table.path, interval), table.read
    )


def start_aggregation_stream(
    agg_df: DataFrame, table: StoredTable, interval: str | None
) -> RunningStream:
    """Start a query that upserts the updated rows of a streaming aggregation into `table`."""

    def upsert_batch(updates_df: DataFrame, load_id: LoadId) -> None:
        if table.has(load_id):
            # The batch is already committed, but must still be computed to advance Spark's state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.merge(updates_df, load_id)

    return start_table_stream(agg_df, table, upsert_batch, interval)
