"""Helpers for starting and awaiting ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framelake.session import scoped_settings, small_file_settings

# State never expires, so store it on disk with RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the ``progress`` directory.

    It processes available data and stops, unless ``trigger_interval`` (e.g. ``"1 minute"``) is set.
    Spark reruns the last batch after a failure, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with scoped_settings(stream_df.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{progress}/stream").start()


def await_queries(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    File sources reread settings every micro-batch, so the small-file settings apply while waiting.
    """
    active_queries = list(queries)
    with scoped_settings(spark, small_file_settings(spark)):
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
