"""Intermediate Parquet tables in the shared scratch directory.

Like checkpoints, these tables survive executor loss. Unlike checkpoints, they are compressed and
support column and partition pruning.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetodds.operators.staging import get_shared_scratch_dir
from fleetodds.session import default_settings
from fleetodds.sources.folders import child, resolve_hadoop_path
from fleetodds.sources.sinks import read_with_schema_of

Stage = Callable[..., DataFrame]

_WORKING_SETTINGS = {
    # Clean up shuffle files as soon as a table is written, without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: a batch of long strings is copied several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Each row group is read by one task, so groups of millions of narrow rows would leave cores idle.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 100_000}


def stage_table(frame: DataFrame, divided_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a staging table that is deleted when the application exits."""
    options = _SMALL_ROW_GROUPS if divided_by else {}
    return _write(_new_scratch_dir(frame.sparkSession), frame, divided_by, **options)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage_table`` whose tables are deleted when the context exits."""
    with default_settings(spark, _WORKING_SETTINGS), _temporary_scratch_dir(
        spark
    ) as folder:
        yield partial(_write, folder)


@contextmanager
def bucketed_table(
    frame: DataFrame, key: str | Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Yield a temporary table bucketed by ``key``, so grouping by that key avoids a shuffle.

    Each task should hold few keys, since it writes one file per bucket. Bucketing metadata requires
    a catalog, so the table is registered in the current database until the context exits.
    """
    spark = frame.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    with _temporary_scratch_dir(spark) as folder:
        frame.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=child(folder, table_name)
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def _temporary_scratch_dir(spark: SparkSession) -> Iterator[str]:
    folder = _new_scratch_dir(spark)
    try:
        yield folder
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _new_scratch_dir(spark: SparkSession) -> str:
    folder = child(get_shared_scratch_dir(spark), f"tables-{uuid.uuid4().hex}")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _write(
    folder: str, frame: DataFrame, divided_by: Sequence[str] = (), **options
) -> DataFrame:
    path = child(folder, uuid.uuid4().hex)
    frame.write.options(**options).partitionBy(*divided_by).parquet(path)
    return read_with_schema_of(frame, path)
