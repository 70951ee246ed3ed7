"""Helpers for idempotent micro-batch processing with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendfeed.session import overriding

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


def start_stream(
    stream: DataFrame,
    apply: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply`` with each micro-batch and a unique label that is stable across replays."""
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply(batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}.{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider.

    State that is never evicted would outgrow the executor heaps. The number of state ``partitions`` is fixed when
    the query first starts and defaults to the session's shuffle partition count.
    """
    with _QUERY_START_LOCK:
        settings = {
            name: value
            for name, value in _ROCKSDB_STATE_STORE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with overriding(spark, settings):
            yield
