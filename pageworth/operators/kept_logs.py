"""Incremental cache of cleaned logs, stored by day in the `stages` folder for downstream jobs.

Cleaning reads the widest log column and matches every URL, yet a day's output depends only on that
day's files and a few settings. Each log partition is therefore cleaned once and cached under a hash
of those inputs. Advancing the period by a day cleans only that day, a pricing change reprocesses
only the clicks, and a job that does not return requests never reads them.

Per-user loads are cached alongside the rows, so choosing a layout needs no scan either.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pageworth import filesystem
from pageworth.config import Period, Settings
from pageworth.operators.cleaning import (
    PAGE_KEYS,
    classify_views,
    clean_visits,
    price_click_log,
    validation_rules,
)
from pageworth.operators.hot_users import to_activity, estimate_loads
from pageworth.operators.load_profile import (
    ENTRY_SCHEMA,
    RESOLUTION,
    coarsest_resolution,
    daily_loads,
    filter_to_period,
)
from pageworth.runtime import run_concurrently, scratch_scope
from pageworth.sources.logs import Logs, is_catalog_location
from pageworth.sources.portions import (
    UNPARTITIONED,
    digest,
    partition_predicate,
    partition_versions,
    version_of_day,
)

FOLDER = "cleaned"
# Success marker created in an attempt's folder once the write is complete.
FINISHED_MARKER = "finished"

# Bump whenever cleaning produces different rows or columns, to invalidate cached partitions.
_FORMAT_VERSION = 1
# Settings that affect a log's cleaned rows. The period and hour only filter them.
_CACHE_KEY_SETTINGS = {
    "page_views": ("source_tz", "zoned_times", "ok_status", "page_rules"),
    "cpc_clicks": ("source_tz", "zoned_times", "pricing"),
    "cpa_clicks": ("source_tz", "zoned_times", "pricing"),
    "visits": (),
}
_VIEW_COLUMNS = ("user_id", "event_time", "request", *PAGE_KEYS, "day", "hour")

logger = logging.getLogger(__name__)


def refresh_cached_logs(
    logs: Logs, location: str, settings: Settings, site: str | None = None
) -> dict[str, CachedLog]:
    """Concurrently refresh the caches of the given unfiltered logs from `location`."""
    require_file_location(location)
    spark = next(iter(logs.values())).sparkSession
    cached_logs = {
        log: CachedLog(log, df, location, settings, site) for log, df in logs.items()
    }
    run_concurrently(
        spark, *(cached_log.refresh for cached_log in cached_logs.values())
    )
    return cached_logs


def require_file_location(location: str) -> None:
    if is_catalog_location(location):
        raise ValueError(
            "stages cannot be kept for catalog tables, which may change unseen"
        )


class CachedLog:
    """One log's cleaned partitions within the period, as of the last `refresh`.

    Each write attempt uses its own folder and adds a success marker when it finishes. Partial
    output from an interrupted job is never read, and concurrent jobs do not duplicate rows.
    """

    def __init__(
        self,
        log: str,
        df: DataFrame,
        location: str,
        settings: Settings,
        site: str | None = None,
    ) -> None:
        self._spark = df.sparkSession
        self._log = log
        self._raw = df
        self._settings = settings
        source = filesystem.qualify_path(self._spark, location), site
        cache_key = digest(
            _FORMAT_VERSION,
            source,
            *map(partial(getattr, settings), _CACHE_KEY_SETTINGS[log]),
        )
        self._folder = filesystem.join(settings.stages, FOLDER, log, cache_key)
        self._attempts: dict[str, str] = {}
        first = settings.period.first_day
        last = settings.period.last_day
        self._whole_days = replace(
            settings, period=Period(first, last, last), hour=None
        )

    def refresh(self) -> None:
        """Clean new or changed partitions without reading the others."""
        versions, finished = self._versions(), self._finished()
        if stale := {
            name: version
            for name, version in versions.items()
            if version not in finished
        }:
            logger.info(
                "cleaning %d of %d portions of %s", len(stale), len(versions), self._log
            )
            finished |= dict.fromkeys(stale.values(), self._keep(stale))
        self._attempts = {version: finished[version] for version in versions.values()}

    def rows(self) -> DataFrame:
        """Return the period's cleaned rows, each with the `day` of its source partition."""
        df = self._read("rows", self._cleaned(self._raw).schema, self._attempts)
        return df.filter(validation_rules(self._log, self._settings)["out_of_range"])

    def loads(self) -> DataFrame:
        """Return the loads for `choose_layout`, resampling only if `max_user_rows` is very low."""
        if RESOLUTION > coarsest_resolution(self._settings):
            return estimate_loads([to_activity(self.rows())], self._settings)
        entries = self._read("loads", ENTRY_SCHEMA, self._attempts)
        return filter_to_period(entries, self._log, self._settings.period)

    def attempts_in_use(self) -> set[str]:
        """Return the ids of attempts that hold a current partition version, without refreshing."""
        finished = self._finished()
        return {
            finished[version]
            for version in self._versions().values()
            if version in finished
        }

    def _versions(self) -> dict[str, str]:
        """Return the current version of each partition.

        An unpartitioned log is cleaned only within the period, so its version includes the period.
        """
        versions = partition_versions(self._raw, self._settings.period)
        if UNPARTITIONED in versions:
            return {
                UNPARTITIONED: digest(versions[UNPARTITIONED], self._whole_days.period)
            }
        return versions

    def _finished(self) -> dict[str, str]:
        """Map each cached version to a completed attempt that contains it."""
        markers = filesystem.find(self._spark, self._folder, f"*/{FINISHED_MARKER}")
        return {
            path.rsplit("=", 1)[1]: attempt_id
            for attempt_id in (marker.split("/")[-2] for marker in markers)
            for path in filesystem.find(
                self._spark, self._folder, f"{attempt_id}/rows/version=*"
            )
        }

    def _cleaned(self, raw_df: DataFrame) -> DataFrame:
        if self._log == "page_views":
            return classify_views(raw_df, self._whole_days).select(*_VIEW_COLUMNS)
        if self._log == "visits":
            return clean_visits(raw_df, self._whole_days)
        return price_click_log(raw_df, self._log, self._whole_days)

    def _keep(self, versions: Mapping[str, str]) -> str:
        """Clean and write the given partitions in a new attempt, and return its id."""
        attempt_id = uuid.uuid4().hex
        attempts = dict.fromkeys(versions.values(), attempt_id)

        def write(table: str, df: DataFrame) -> None:
            writer = df.withColumn(
                "version", version_of_day(versions)
            ).write.partitionBy("version")
            writer.parquet(filesystem.join(self._folder, attempt_id, table))
            # Spark does not create a folder for an empty partition.
            for folder in self._folders(table, attempts):
                filesystem.make_folder(self._spark, folder)

        cleaned_df = self._cleaned(self._raw.filter(partition_predicate(versions)))
        write("rows", cleaned_df)
        with scratch_scope():
            stored_df = self._read("rows", cleaned_df.schema, attempts)
            write(
                "loads",
                daily_loads(to_activity(stored_df), RESOLUTION).hint(
                    "rebalance", "day"
                ),
            )
        filesystem.make_folder(
            self._spark, filesystem.join(self._folder, attempt_id, FINISHED_MARKER)
        )
        return attempt_id

    def _read(
        self, table: str, schema: StructType | str, attempts: Mapping[str, str]
    ) -> DataFrame:
        folders = map(filesystem.escape_glob, self._folders(table, attempts))
        return self._spark.read.schema(schema).parquet(*folders)

    def _folders(self, table: str, attempts: Mapping[str, str]) -> list[str]:
        return [
            filesystem.join(self._folder, attempt_id, table, f"version={version}")
            for version, attempt_id in attempts.items()
        ]
