"""Run streaming queries until all available input is processed."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.session import temporary_defaults
from lapsewatch.sources.storage import ResultFolder

# State is never evicted, so store it on disk with RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def create_append_writer(
    stream_df: DataFrame, results: ResultFolder, name: str
) -> DataStreamWriter:
    """Create a Parquet append writer. The sink's metadata log commits each micro-batch exactly once."""
    return stream_df.writeStream.format("parquet").option("path", results.path_of(name))


def read_appended(stream_df: DataFrame, results: ResultFolder, name: str) -> DataFrame:
    """Read the table written by :func:`create_append_writer`, using the schema of ``stream_df``."""
    return results.spark.read.schema(stream_df.schema).parquet(results.path_of(name))


def run_available_now(
    results: ResultFolder, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run streaming queries concurrently, each from its own checkpoint, until all available input is processed."""
    queries = []
    try:
        # A streaming query copies the session's settings when it starts.
        with _settings_lock, temporary_defaults(results.spark, STATE_SETTINGS):
            for name, writer in writers.items():
                checkpoint = results.path_of(f"_checkpoints/{name}")
                queries.append(
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True)
                    .start()
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
