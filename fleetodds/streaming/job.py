"""Shared streaming utilities: exact deduplication and restart-safe sinks.

Each job stores its checkpoint and output tables in one directory; they must be kept together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetodds.operators.staging import is_local
from fleetodds.session import default_settings
from fleetodds.sources.folders import child
from fleetodds.sources.keyed_table import KeyedTable

# Messages can be arbitrarily late, so no watermark can expire state; RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# State settings are applied through the shared session config, so only one job may start at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callable that returns its current output."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with _START_LOCK, default_settings(self.spark, _state_defaults(self.spark)):
            return writer.start(checkpointLocation=child(self.folder, "checkpoint"))

    def catch_up(self) -> DataFrame:
        """Process all data available since the last checkpoint and return the current output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def append_job(df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends rows, exactly once, to the Parquet directory ``table``."""
    spark = df.sparkSession
    path = child(job_dir, "table")
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, job_dir, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def upsert_job(aggregates: DataFrame, key: Sequence[str], job_dir: str) -> StreamJob:
    """Build a job that upserts a streaming aggregation's changed groups into the keyed ``table``."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    path = child(job_dir, "table")
    table = KeyedTable.latest_wins(
        with_batch_id(aggregates, 0), path, key, ["batch_id"]
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(with_batch_id(batch_df, batch_id))
    )
    return StreamJob(
        aggregates.sparkSession, job_dir, writer, lambda: table.read().drop("batch_id")
    )


def deduplicate_messages(messages: DataFrame, key: str) -> DataFrame:
    """Deduplicate messages by ``key``, regardless of how often or how late they are redelivered.

    Spark shuffles all duplicates of a key to the same task. Deduplicating within each Arrow batch
    first prevents a burst of redeliveries from skewing the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [key]
    )


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, which a query copies from the session at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
