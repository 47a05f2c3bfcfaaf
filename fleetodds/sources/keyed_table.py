"""Merge-on-read upserts for a Parquet table with one row per key.

Parquet can't be updated in place, and rewriting a large table for every small batch is too costly.
Instead, each batch is written as a versioned folder of changes that is merged at read time. Once
the changes exceed the snapshot in size, they are compacted into a new snapshot. A folder is visible
only after its write commits, so an interrupted job always leaves a consistent table. Nothing is
deleted; folders older than the two latest snapshots can be removed by a retention policy.
"""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from fleetodds.errors import InputError
from fleetodds.functions.fingerprints import fingerprint
from fleetodds.operators.joins import join_on_group_keys
from fleetodds.operators.reshape import latest_per_key, union_all
from fleetodds.operators.sieve import split_by_bloom_filter
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.sources.folders import child, glob_paths, get_folder_size
from fleetodds.sources.scratch import stage_table
from fleetodds.sources.sinks import overwrite_table, write_once

MAX_PENDING_BATCHES = 64

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class _Part(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Attributes:
        merge: Deduplicates rows to one per key. Must be idempotent, commutative and
            associative.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    @classmethod
    def latest_wins(
        cls, template_df: DataFrame, path: str, key: Sequence[str], order: Sequence[str]
    ) -> "KeyedTable":
        """Create a table with ``template_df``'s schema, keeping each key's latest row by ``order``."""
        merge = partial(latest_per_key, key=key, order=order)
        return cls(template_df.sparkSession, path, template_df.schema, key, merge)

    def start_from(self, df: DataFrame, merged: bool = False) -> None:
        """Initialize the table from ``df``, or verify that it was initialized from the same rows.

        Later versions build on the first, so different initial rows raise ``InputError``.
        See ``upsert`` for ``merged``.
        """
        is_new = not self._parts()
        fingerprint_col = fingerprint(*self.schema.names).alias("fingerprint")
        df = df if merged else self.merge(df)
        observation = Observation()
        self.upsert(
            df.observe(observation, fingerprint_col) if is_new else df,
            version=0,
            merged=True,
        )

        def get_initial_fingerprint() -> DataFrame:
            if is_new:
                return create_local_dataframe(
                    self.spark,
                    [observation.get.values()],
                    df.select(fingerprint_col).schema,
                )
            # A previous run stopped after writing the rows but before writing their fingerprint.
            return self.read(before=1).select(fingerprint_col)

        fingerprint_df = write_once(
            self.spark, child(self.path, "origin"), get_initial_fingerprint
        )
        if not is_new and fingerprint_df.first() != df.select(fingerprint_col).first():
            raise InputError(
                f"{self.path} was started from other rows; merge into a new folder"
            )

    def upsert(
        self, df: DataFrame, version: int | None = None, merged: bool = False
    ) -> None:
        """Merge rows into the table as ``version``, which defaults to the next version.

        Versions up to the latest committed one are skipped, so a stream can pass its batch ID.
        Set ``merged`` if the rows are already deduplicated by key, to avoid a shuffle.
        """
        parts = self._parts()
        next_version = parts[-1].version + 1 if parts else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        df = df if merged else self.merge(df)
        parts.append(self._write(df, version, _CHANGES if parts else _SNAPSHOT))
        snapshot_size, *change_sizes = (
            get_folder_size(self.spark, part.path) for part in parts
        )
        if (
            sum(change_sizes) > snapshot_size
            or len(change_sizes) >= MAX_PENDING_BATCHES
        ):
            self.compact()

    def update(
        self, keys_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert rows derived from the current rows and return the updated table.

        ``update_fn`` receives the rows matching ``keys_df``, possibly with false positives. It
        returns at most one row per requested key, which ``merge`` must prefer over the current row.
        Unlike reading before and after an upsert, this searches the table once and skips re-merging.
        """
        candidates_df, unmatched_df = self._sift(self.read(), keys_df)
        candidates_df = stage_table(candidates_df)
        self.upsert(update_fn(candidates_df), merged=True)
        latest_part = self._parts()[-1]
        if latest_part.kind == _SNAPSHOT:
            return self.read()
        changes_df = self._scan([latest_part])
        unchanged_df = join_on_group_keys(
            candidates_df, changes_df.select(*self.key), self.key, "anti"
        )
        return union_all([unmatched_df, unchanged_df, changes_df])

    def compact(self) -> str:
        """Compact pending changes into a plain Parquet snapshot and return its path."""
        latest_part = self._parts()[-1]
        if latest_part.kind == _CHANGES:
            latest_part = self._write(self.read(), latest_part.version, _SNAPSHOT)
        return latest_part.path

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        parts = self._parts(before)
        snapshot_df = self._scan(parts[:1])
        changes_df = self._scan(parts[1:])
        if len(parts) <= 1:
            return snapshot_df
        candidates_df, unmatched_df = self._sift(snapshot_df, changes_df)
        return unmatched_df.unionByName(
            self.merge(candidates_df.unionByName(changes_df))
        )

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the rows matching the given keys."""
        stored_df = self._scan(self._parts(before))
        return self.merge(
            join_on_group_keys(stored_df, keys_df.select(*self.key), self.key, "semi")
        )

    def _sift(self, df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply ``split_by_bloom_filter`` with only the keys found in ``df``, to limit saturation."""
        matched_keys_df = join_on_group_keys(
            df.select(*self.key), keys_df.select(*self.key), self.key, "semi"
        )
        return split_by_bloom_filter(df, matched_keys_df, self.key)

    def _parts(self, before: int | None = None) -> list[_Part]:
        """List the latest committed snapshot followed by its subsequent change batches."""
        parts = []
        for marker_path in sorted(
            glob_paths(self.spark, child(self.path, "v*.*", "_SUCCESS"))
        ):
            folder = posixpath.dirname(marker_path)
            version, kind = posixpath.basename(folder).removeprefix("v").split(".")
            if before is None or int(version) < before:
                previous_parts = parts if kind == _CHANGES else []
                parts = [*previous_parts, _Part(int(version), kind, folder)]
        return parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> _Part:
        folder = child(self.path, f"v{version:012d}.{kind}")
        overwrite_table(df, folder)
        return _Part(version, kind, folder)
