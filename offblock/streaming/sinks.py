"""Idempotent merge and append sinks for writing micro-batches to plain Parquet tables."""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from posixpath import join
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.values import to_ddl
from offblock.operators.columns import conform_to_schema
from offblock.sources import files
from offblock.sources.tables import (
    read_or_empty,
    read_parquet,
    create_small_table,
    write_parquet,
    write_partitions,
)

PARTITION_COLUMN = "part"
BATCH_ID_COLUMN = "batch_id"

# Spark's readers ignore names that start with an underscore.
_INDEX_DIR = "_index"


class _IndexSegment(NamedTuple):
    """A table subdirectory holding one partition's keys from `size` batches, up to `last_batch`."""

    folder: str
    last_batch: int
    size: int


def date_partition(date_col: Column, pattern: str) -> Column:
    """Format a date or timestamp as a partition value, using a pattern such as `yyyy` or `yyyy-MM`."""
    return F.coalesce(F.date_format(date_col.cast("date"), pattern), F.lit("undated"))


@dataclass(frozen=True)
class _PartitionedTable:
    spark: SparkSession
    path: str
    types: Mapping[str, str]
    partition: Column

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return read_or_empty(self.spark, self.path, self.types)

    def _with_part(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.types).withColumn(
            PARTITION_COLUMN, self.partition.cast("string")
        )

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [
            row[PARTITION_COLUMN]
            for row in df.select(self.partition.cast("string").alias(PARTITION_COLUMN))
            .distinct()
            .collect()
        ]


@dataclass(frozen=True)
class MergedTable(_PartitionedTable):
    """A table that merges each batch into its existing rows, rewriting only the affected partitions.

    Overwriting partitions is not atomic, so the merged rows are first written to `staging` along
    with the batch ID. A replayed batch republishes the staged rows instead of merging again.
    """

    staging: str

    def merge(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` applied to their existing rows and the updates."""
        partitions = self._parts_of(updates_df)
        staged_rows_path = join(self.staging, "rows")
        staged_batch_id_path = join(self.staging, "batch")
        if files.read_text(self.spark, staged_batch_id_path) != str(batch_id):
            write_parquet(
                self._with_part(merge_fn(self._read_parts(partitions), updates_df)),
                staged_rows_path,
            )
            files.write_text(self.spark, staged_batch_id_path, str(batch_id))
        write_partitions(
            read_parquet(self.spark, staged_rows_path),
            self.path,
            [PARTITION_COLUMN],
            keep_others=True,
        )

    def _read_parts(self, partitions: list[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        dir_names = {
            f"{PARTITION_COLUMN}={partition}" for partition in partitions
        }.intersection(files.list_names(self.spark, self.path))
        if not dir_names:
            return create_small_table(self.spark, [], self.types)
        return self.spark.read.schema(to_ddl(self.types)).parquet(
            *(join(self.path, name) for name in sorted(dir_names))
        )


@dataclass(frozen=True)
class DeduplicatedLog(_PartitionedTable):
    """An append-only table that stores each row once, however often or late its duplicates arrive.

    Streaming deduplication would need either unbounded state or a watermark that lets late
    duplicates through, so batches are deduplicated against the table itself. Duplicates share a
    partition, so a batch is compared only with the keys of the affected partitions.

    A small per-partition index records the segments holding its keys, so a batch never lists the table.
    Whenever `merge_after` segments cover the same number of batches, their keys are compacted into one.
    A key lookup in a partition written by n batches therefore reads O(log n) directories.
    """

    key: str
    merge_after: int = 16

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows whose key did not appear in an earlier batch."""
        self._index_older_batches()
        segments_by_partition = {
            partition: self._segments_before(batch_id, partition)
            for partition in self._parts_of(batch_df)
        }
        existing_keys_df = self._keys_in(
            [
                segment
                for segments in segments_by_partition.values()
                for segment in segments
            ]
        )
        new_df = (
            self._with_part(batch_df)
            .distinct()
            .join(existing_keys_df, self.key, "left_anti")
        )
        batch_dir = join(self.path, f"{BATCH_ID_COLUMN}={batch_id}")
        write_partitions(new_df, batch_dir, [PARTITION_COLUMN], keep_others=False)
        for partition, segment in self._segments_of(batch_id).items():
            files.write_text(
                self.spark,
                self._index(partition),
                json.dumps([*segments_by_partition[partition], segment]),
            )
        return read_or_empty(self.spark, batch_dir, self.types)

    def _index(self, partition: str) -> str:
        return join(self.path, _INDEX_DIR, f"{partition}.json")

    def _segments_of(self, batch_id: int) -> dict[str, _IndexSegment]:
        batch_dir = f"{BATCH_ID_COLUMN}={batch_id}"
        dir_names = files.list_names(self.spark, join(self.path, batch_dir))
        return {
            unquote(name.partition("=")[2]): _IndexSegment(
                join(batch_dir, name), batch_id, 1
            )
            for name in dir_names
        }

    def _segments_before(self, batch_id: int, partition: str) -> list[_IndexSegment]:
        indexed_segments = (
            _IndexSegment(*entry)
            for entry in json.loads(
                files.read_text(self.spark, self._index(partition)) or "[]"
            )
        )
        segments = [
            segment for segment in indexed_segments if segment.last_batch < batch_id
        ]
        while (
            len(tail := segments[-self.merge_after :]) == self.merge_after
            and tail[0].size == tail[-1].size
        ):
            compacted_dir = files.new_folder_path(self.spark, "keys", parent=_INDEX_DIR)
            write_parquet(self._keys_in(tail), join(self.path, compacted_dir))
            segments[-len(tail) :] = [
                _IndexSegment(
                    compacted_dir,
                    tail[-1].last_batch,
                    sum(segment.size for segment in tail),
                )
            ]
        return segments

    def _keys_in(self, segments: list[_IndexSegment]) -> DataFrame:
        key_schema = {self.key: self.types[self.key]}
        if not segments:
            return create_small_table(self.spark, [], key_schema)
        return self.spark.read.schema(to_ddl(key_schema)).parquet(
            *(join(self.path, segment.folder) for segment in segments)
        )

    def _index_older_batches(self) -> None:
        """Backfill the index from existing batches if the table does not have one yet."""
        if files.exists(
            self.spark, marker_path := join(self.path, _INDEX_DIR, "complete")
        ):
            return
        segments_by_partition = defaultdict(list)
        for batch_id in sorted(
            int(name.partition("=")[2])
            for name in files.list_names(self.spark, self.path)
        ):
            for partition, segment in self._segments_of(batch_id).items():
                segments_by_partition[partition].append(segment)
        for partition, segments in segments_by_partition.items():
            files.write_text(self.spark, self._index(partition), json.dumps(segments))
        files.write_text(self.spark, marker_path, "")
