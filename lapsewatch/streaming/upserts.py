"""Upserts into plain Parquet, for clusters without a table format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.operators.cleaning import latest_per_key
from lapsewatch.operators.reshape import filter_by_keys
from lapsewatch.schema import to_ddl
from lapsewatch.sources.storage import Content, ResultFolder

CHANGES_PER_SNAPSHOT = 16
_INITIAL_BATCH_ID = -1


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, as ranked by the ``order`` columns.

    Each batch is written to its own folder, so merge cost scales with batch size and replays are
    idempotent. Changes are compacted into a snapshot every ``CHANGES_PER_SNAPSHOT`` batches,
    after which older folders are no longer read.
    """

    def __init__(
        self, folder: ResultFolder, schema: str, key: str, order: Sequence[str]
    ):
        self.folder = folder
        self.schema = schema
        self.key = key
        self.order = order

    def seed(self, rows: Content) -> None:
        """Write the initial snapshot unless it exists. ``rows`` must have one row per key."""
        self.folder.table(_batch_folder_name(_INITIAL_BATCH_ID, "snapshot"), rows)

    def merge(self, rows: DataFrame, batch: int) -> DataFrame:
        """Upsert a batch with one row per key and return its stored copy. Batch IDs increase from 0."""
        stored_df = self.folder.table(_batch_folder_name(batch, "changes"), rows)
        if len(self._current(batch)) > CHANGES_PER_SNAPSHOT:
            self.folder.table(_batch_folder_name(batch, "snapshot"), self.read(batch))
        return stored_df

    def has(self, batch: int) -> bool:
        return self.folder.has(_batch_folder_name(batch, "changes"))

    def read(
        self, batch: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``batch`` (default: latest), optionally filtered by materialized ``keys``."""
        names = self._current(batch)
        versions = self.folder.read(names, self.schema)
        if keys is not None:
            versions = filter_by_keys(versions, keys, self.key)
        return (
            versions
            if len(names) == 1
            else latest_per_key(versions, self.key, self.order)
        )

    def _current(self, batch: int | None) -> list[str]:
        """Return the folder names of the latest snapshot and subsequent changes, as of ``batch``."""
        names = [
            name
            for name in self.folder.names()
            if batch is None or name <= _batch_folder_name(batch, "snapshot")
        ]
        return names[
            max(
                (i for i, name in enumerate(names) if name.endswith("snapshot")),
                default=0,
            ) :
        ]


def create_upsert_writer(
    totals: DataFrame, folder: ResultFolder, key: str
) -> tuple[DataStreamWriter, UpsertTable]:
    """Return a writer that upserts a streaming aggregate's updated rows, along with its target table.

    The table's ``batch`` column holds the ID of the micro-batch that last updated each row.
    """
    table = UpsertTable(
        folder, to_ddl({**dict(totals.dtypes), "batch": "bigint"}), key, ["batch"]
    )

    def upsert_batch(batch_df: DataFrame, batch: int) -> None:
        if table.has(batch):
            # A replayed batch is already stored, but must still be executed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        table.merge(batch_df.selectExpr("*", f"{batch}L AS batch"), batch)

    return totals.writeStream.outputMode("update").foreachBatch(upsert_batch), table


def _batch_folder_name(batch: int, content: str) -> str:
    return f"{batch - _INITIAL_BATCH_ID:012d}-{content}"
