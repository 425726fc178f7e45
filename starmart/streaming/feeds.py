"""Streaming file sources and micro-batch execution."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.joins import estimate_sort_partitions
from starmart.session import (
    get_size_setting_bytes,
    get_shuffle_partitions,
    unless_configured,
)
from starmart.sources.raw import SCHEMAS
from starmart.storage.files import Location
from starmart.storage.scratch import scratch_scope
from starmart.storage.tables import Table
from starmart.storage.warehouse import Warehouse

UNLIMITED_BATCH_BYTES = 2**62

STATE_SETTINGS = {
    # Use RocksDB: a day of view IDs exhausts executor heap long before it exhausts local disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on the watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size of about one input split per shuffle partition."""
    return get_shuffle_partitions(spark) * get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )


def scale_shuffle_partitions(batch_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions with the batch to bound task size."""
    n_partitions = estimate_sort_partitions(batch_df.sparkSession, batch_df.count())
    if not n_partitions:
        return nullcontext()
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }
    return unless_configured(batch_df.sparkSession, settings)


def get_checkpoint_location(name: str, warehouse: Warehouse) -> Location:
    return warehouse.root / "checkpoints" / name


def require_checkpoint(name: str, warehouse: Warehouse, table: Table) -> None:
    """Raise if a table storing batch IDs exists without its checkpoint, as IDs would reset to 0."""
    if table.exists() and not get_checkpoint_location(name, warehouse).exists():
        raise FileNotFoundError(
            f"The checkpoint of {table.name} is gone. Restore it, or start in a new warehouse."
        )


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source: a directory, a glob or a single file.

    ``batch_bytes`` limits the size of each micro-batch. With a trigger interval in ``every``, such
    as ``"5 minutes"``, the stream runs until stopped; otherwise it ends once it has caught up.
    """

    path: str
    batch_bytes: int | None = None
    every: str | None = None

    def at_once(self) -> Feed:
        """Return a feed that reads the whole backlog in one batch, unless ``batch_bytes`` is set.

        Use this for streams that compare every batch against the whole target table. With
        fixed-size batches, the cost of catching up would be quadratic in the size of the backlog.
        """
        return replace(self, batch_bytes=self.batch_bytes or UNLIMITED_BATCH_BYTES)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the feed as a streaming DataFrame using the raw table's declared schema."""
        return (
            spark.readStream.schema(SCHEMAS[table])
            .option(
                "maxBytesPerTrigger", self.batch_bytes or default_batch_bytes(spark)
            )
            # By default, Spark ignores files more than a week older than the newest one.
            .option("maxFileAge", f"{UNLIMITED_BATCH_BYTES}ms")
            .parquet(self._glob(spark))
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        warehouse: Warehouse,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the named streaming query, resuming from its checkpoint in the warehouse.

        Scratch tables are released after each batch is written.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", get_checkpoint_location(name, warehouse).path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with unless_configured(warehouse.spark, STATE_SETTINGS):
            return writer.start()

    def _glob(self, spark: SparkSession) -> str:
        """Convert a literal path to a glob that matches only that path.

        With a glob, Spark also accepts a single file and does not bind the checkpoint to one
        directory, so a live feed can resume from a backfill's checkpoint.
        """
        if any(character in self.path for character in "*?[{"):
            return self.path
        if not Location(spark, self.path).exists():
            raise FileNotFoundError(f"There is no feed at {self.path}.")
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, f"{{{name}}}")


StreamJob = Callable[[Feed, Warehouse], StreamingQuery]
