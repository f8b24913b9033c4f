"""A merge-on-read Parquet table updated in numbered steps, each committed exactly once.

Incremental jobs need crash-safe upserts and deletes, which plain Parquet does not support. Each
step writes to a new directory and is committed once Spark writes the `_SUCCESS` marker. Files are
never rewritten or deleted, so commits are atomic and retrying a committed step is a no-op.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.operators.lookups import anti_join
from pageworth.runtime import union_all
from pageworth.sources.logs import to_ddl

DELETED = "_deleted"

_STEP = "_step"
_IN_PLACE = "_in_place"
_PARTITION_COLUMNS = ("_span", "_bucket")

logger = logging.getLogger(__name__)


class TablePartition(NamedTuple):
    """A partition of a stored table, identified by a date range index and a hash bucket."""

    span: int
    bucket: int


class StoredTable:
    """A view of the table at `path` as of when it was opened, plus writes through this instance.

    With a `key`, later rows upsert or delete earlier ones; without one, the table is append-only.
    The SQL expressions `span` and `bucket` determine a row's `TablePartition`. They must have low
    cardinality and never change for a given key.

    Reads can be limited to specific partitions. A partition is compacted into a snapshot after
    `snapshot_every` steps have changed it, which bounds read amplification. Each file is sorted by
    the `sorted_by` time column, so filters on it can skip older rows. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
        snapshot_every: int | None = 16,
        sorted_by: str | None = None,
        span: str = "0",
        bucket: str = "0",
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.sorted_by = sorted_by
        self._part = [f"bigint({span}) AS _span", f"bigint({bucket}) AS _bucket"]
        self._listings: dict[str, dict[TablePartition, str]] = {}
        self._changes = self._find_folders("changes")
        self._snapshots = self._find_folders("snapshot")

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return sorted(self._changes)

    def steps_behind(self, source: StoredTable) -> list[int]:
        """Return the steps committed to `source` but not to this table, in ascending order."""
        return [step for step in source.steps() if step not in self._changes]

    def parts(self, *steps: int) -> set[TablePartition]:
        """Return the partitions written by the given steps, or by all steps if none are given."""
        return {
            partition
            for step in steps or self._changes
            for partition in self._list(self._changes[step])
        }

    def parts_of(self, rows: DataFrame) -> set[TablePartition]:
        """Return the partitions that `rows` would be written to."""
        return {
            TablePartition(*row)
            for row in rows.selectExpr(*self._part).distinct().collect()
        }

    def parts_from(self, rows: DataFrame) -> set[TablePartition]:
        """Return stored partitions sharing a bucket with any of `rows`, at or after its span."""
        return self.parts_onward(self.parts_of(rows))

    def parts_onward(self, parts: Collection[TablePartition]) -> set[TablePartition]:
        """Return stored partitions sharing a bucket with any of `parts`, at or after its span."""
        min_spans = {bucket: span for span, bucket in sorted(parts, reverse=True)}
        return {
            partition
            for partition in self.parts()
            if partition.span >= min_spans.get(partition.bucket, math.inf)
        }

    def read(
        self,
        as_of_step: int | None = None,
        parts: Collection[TablePartition] | None = None,
    ) -> DataFrame:
        """Read the table at `as_of_step` (default: latest), optionally limited to `parts`."""
        active_dirs = self._live_folders(as_of_step)
        dir_groups = [
            active_dirs[partition]
            for partition in active_dirs
            if parts is None or partition in parts
        ]
        df = self._scan([dirs[0] for dirs in dir_groups])
        if delta_dirs := [directory for dirs in dir_groups for directory in dirs[1:]]:
            changes = self._scan(delta_dirs)
            if self.key:
                df = anti_join(df, changes, self.key)
            if self.key and max(map(len, dir_groups)) > 2:
                changes = self._newest(changes)
            df = union_all(df, changes)
        return df.filter(f"NOT {DELETED}").select(*self.columns)

    def changes(
        self, *steps: int, parts: Collection[TablePartition] | None = None
    ) -> DataFrame:
        """Return the latest change per key in the given steps, optionally limited to `parts`.

        The result includes the `DELETED` tombstone flag.
        """
        partition_dirs = [
            entry for step in steps for entry in self._list(self._changes[step]).items()
        ]
        df = self._scan(
            [
                directory
                for partition, directory in partition_dirs
                if parts is None or partition in parts
            ]
        )
        return (self._newest(df) if self.key and len(steps) > 1 else df).drop(_STEP)

    def in_place(self, rows: DataFrame) -> DataFrame:
        """Mark `rows` to be written without a shuffle, as one file per task and table partition."""
        return rows.withColumn(_IN_PLACE, F.lit(True))

    def write(self, step: int, rows: DataFrame) -> None:
        """Upsert `rows` as `step`, deleting those flagged `DELETED`. No-op if already committed."""
        if step in self._changes:
            return
        if step < max(self._changes, default=0):
            raise ValueError(
                f"{self.path} has taken a later step and cannot go back to {step}"
            )
        self._changes[step] = self._write_folder("changes", step, rows)
        if self.snapshot_every:
            active_dirs = self._live_folders(step)
            if to_compact := {
                partition
                for partition in self.parts(step)
                if len(active_dirs[partition]) > self.snapshot_every
            }:
                self._snapshots[step] = self._write_folder(
                    "snapshot", step, self.read(step, to_compact)
                )

    def replace(self, step: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows `old` with `new`, writing only the differences.

        Tombstones retain their last values in `changes`, so deletes can be propagated downstream.
        """
        if not self._changes:
            self.write(step, new)
            return
        value_struct = F.struct(
            *(name for name in self.columns if name not in self.key)
        )
        changes = (
            old.select(*self.key, value_struct.alias("_old"))
            .join(new.select(*self.key, value_struct.alias("_new")), self.key, "full")
            .filter("NOT _old <=> _new")
            .withColumn("_row", F.coalesce("_new", "_old"))
        )
        self.write(
            step, changes.selectExpr(*self.key, "_row.*", f"_new IS NULL AS {DELETED}")
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_step = F.max(_STEP).over(Window.partitionBy(self.key))
        return (
            changes.withColumn("_newest", latest_step)
            .filter(f"{_STEP} = _newest")
            .drop("_newest")
        )

    def _find_folders(self, prefix: str) -> dict[int, str]:
        markers = filesystem.find(self.spark, self.path, f"{prefix}-*/_SUCCESS")
        step_dirs = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {int(step_dir.split("-")[-2]): step_dir for step_dir in step_dirs}

    def _list(self, step_dir: str) -> dict[TablePartition, str]:
        """List a step's partition directories. Cached because committed steps are immutable."""
        if step_dir not in self._listings:
            self._listings[step_dir] = {
                TablePartition(
                    *(int(segment.split("=")[1]) for segment in path.split("/")[-2:])
                ): path
                for path in filesystem.find(self.spark, step_dir, "_span=*/_bucket=*")
            }
        return self._listings[step_dir]

    def _live_folders(self, as_of_step: int | None) -> dict[TablePartition, list[str]]:
        """Map each partition to its base directory followed by its subsequent delta directories."""
        active_dirs: dict[TablePartition, list[str]] = {}
        for step in (
            step for step in self.steps() if as_of_step is None or step <= as_of_step
        ):
            for partition, directory in self._list(self._changes[step]).items():
                active_dirs.setdefault(partition, []).append(directory)
            if step in self._snapshots:
                active_dirs |= {
                    partition: [snapshot_dir]
                    for partition, snapshot_dir in self._list(
                        self._snapshots[step]
                    ).items()
                }
        return active_dirs

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = to_ddl({**self.columns, DELETED: "boolean", _STEP: "bigint"})
        df = self.spark.read.schema(schema).parquet(*map(filesystem.escape_glob, paths))
        return df if paths else df.filter("false")

    def _write_folder(self, prefix: str, step: int, rows: DataFrame) -> str:
        output_df = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ),
            DELETED if DELETED in rows.columns else f"false AS {DELETED}",
            f"{step}L AS {_STEP}",
            *self._part,
        )
        if _IN_PLACE not in rows.columns:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", *_PARTITION_COLUMNS)
        if self.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *_PARTITION_COLUMNS, self.sorted_by
            )
        step_dir = filesystem.join(
            self.path, f"{prefix}-{step:010d}-{uuid.uuid4().hex}"
        )
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*_PARTITION_COLUMNS).parquet(step_dir, compression="zstd")
        logger.info("wrote %s", step_dir)
        return step_dir
