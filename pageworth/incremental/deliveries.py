"""Detect new raw rows in a log location without a full rescan.

A ledger stores a row count and checksum for each *cell* of the logs as of the last ingestion. A
cell groups rows by log, event day and user hash bucket, so rows that are identical after cleaning
share a cell regardless of their source `day` partition. Checksums are recomputed only for
partitions whose files have changed, and only cells whose count or checksum differs can contain
new rows.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import Settings
from pageworth.functions.times import clamp, round_down
from pageworth.operators.cleaning import event_time
from pageworth.operators.layouts import plausible_time_range
from pageworth.operators.lookups import prefilter_by_keys
from pageworth.runtime import run_concurrently, materialize, union_all
from pageworth.sources.logs import Logs, period_predicate, user_column
from pageworth.sources.portions import (
    UNPARTITIONED,
    partition_predicate,
    partition_versions,
    version_of_day,
)
from pageworth.sources.tables import StoredTable

CELLS_PER_DAY = 256

_CELL_KEYS = ["log", "event_day", "users"]
_LEDGER_SCHEMA = {
    "log": "string",
    "event_day": "bigint",
    "users": "bigint",
    "day": "date",
    "row_count": "bigint",
    "checksum": "decimal(38)",
    "version": "string",
}


class Delivery:
    """Detects changes in raw `logs` by comparing them with the ledger in `store`.

    If `plain_files` is false, the data can change without any file changing (e.g. a SQL view), so
    all checksums are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        logs: Logs,
        settings: Settings,
        plain_files: bool,
    ) -> None:
        self._logs, self._settings = logs, settings
        ledger_path = filesystem.join(store, "ledger")
        self._ledger = StoredTable(
            spark, ledger_path, _LEDGER_SCHEMA, [*_CELL_KEYS, "day"]
        )
        self._recorded = self._ledger.read()
        # Safe to collect: there is at most one version per log and day.
        known_versions = {
            version
            for (version,) in self._recorded.select("version").distinct().collect()
        }
        listing_tasks = [
            partial(_versions, log, rows, plain_files) for log, rows in logs.items()
        ]
        listings = run_concurrently(spark, *listing_tasks)

        checksum_dfs = [self._recorded.limit(0)]
        for log, versions in zip(logs, listings):
            if changed := {
                name: version
                for name, version in versions.items()
                if version not in known_versions
            }:
                checksum_dfs.append(self._sums(log, changed))
        self._gone = known_versions.difference(
            *(versions.values() for versions in listings)
        )
        self._old = self._recorded.filter(F.col("version").isin(sorted(self._gone)))
        self._new = materialize(union_all(*checksum_dfs))

    def suspects(self) -> Logs:
        """Return a superset of the rows in changed cells, scanning only the days that contain them.

        Logs with no changed cells are omitted.
        """
        join_keys = [name for name in _LEDGER_SCHEMA if name != "version"]
        changed_entries = self._new.join(self._old, join_keys, "left_anti")
        changed_cells = materialize(changed_entries.select(_CELL_KEYS).distinct())
        cell_entries = union_all(self._new, self._recorded).join(
            changed_cells, _CELL_KEYS, "left_semi"
        )
        candidates = {}
        for log, days in (
            cell_entries.groupBy("log").agg(F.collect_set("day")).collect()
        ):
            rows = self._with_cell(log).filter(F.col("day").isin(days))
            candidates[log] = prefilter_by_keys(rows, changed_cells, _CELL_KEYS).drop(
                *_CELL_KEYS
            )
        return candidates

    def record(self) -> None:
        """Mark all log rows as ingested. Skipping this affects performance, not correctness."""
        if self._gone or not self._new.isEmpty():
            self._ledger.replace(len(self._ledger.steps()), self._old, self._new)

    def _sums(self, log: str, versions: dict[str, str]) -> DataFrame:
        columns = self._logs[log].columns
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28)")
        return (
            self._with_cell(log)
            .filter(
                partition_predicate(versions)
                & F.expr(period_predicate(log, self._settings.period))
            )
            .groupBy(*_CELL_KEYS, "day")
            .agg(F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum"))
            .withColumn("version", version_of_day(versions))
        )

    def _with_cell(self, log: str) -> DataFrame:
        time_col = (
            F.col("utc_start_time") if log == "visits" else event_time(self._settings)
        )
        return self._logs[log].withColumns(
            {
                "log": F.lit(log),
                "event_day": round_down(
                    clamp(time_col, *plausible_time_range(self._settings.period)),
                    86_400,
                ),
                "users": F.pmod(F.xxhash64(user_column(log)), CELLS_PER_DAY),
            }
        )


def _versions(log: str, rows: DataFrame, plain_files: bool) -> dict[str, str]:
    versions = (
        partition_versions(rows) if plain_files else {UNPARTITIONED: uuid.uuid4().hex}
    )
    return {name: f"{log}-{version}" for name, version in versions.items()}
