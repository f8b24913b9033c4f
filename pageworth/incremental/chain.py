"""Pipeline stages from logs to page statistics, with results cached across jobs.

Most jobs start from visit values or page statistics and spend nearly all their time computing
them. When the `stages` setting is given, the first job caches those tables in that directory, and
later jobs read them instead of the logs.

Each table is keyed by a hash of all its inputs: the period's log files and the relevant settings.
Any change to those causes a cache miss, so jobs never read stale data. The table is then
recomputed from the cached logs (`kept_logs`), which reload only the days that changed.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pageworth import filesystem
from pageworth.config import DEFAULTS, Settings
from pageworth.incremental.stores import is_store, read_stored_visit_values
from pageworth.operators.attribution import visit_values
from pageworth.operators.clickstream import Clickstream
from pageworth.operators.kept_logs import (
    FINISHED_MARKER,
    FOLDER,
    CachedLog,
    refresh_cached_logs,
    require_file_location,
)
from pageworth.operators.statistics import value_stats
from pageworth.operators.visits import summarize_visits
from pageworth.sources.logs import Logs, read_logs
from pageworth.sources.portions import digest, partition_versions

# Bump whenever a stage's output rows or schema change, to invalidate previously cached tables.
_FORMAT_VERSION = 1
# Settings that do not affect stage output. New settings are in the cache key unless listed here.
_NEUTRAL_SETTINGS = {
    *("min_visits", "min_value", "resampling", "precision", "session_gap_s"),
    *("max_user_rows", "profile", "stages", "store_days", "store_buckets"),
}
_STAGES = ("visit_values", "page_stats", "visit_summaries")

logger = logging.getLogger(__name__)


class StageChain:
    """Pipeline stages computed from a log location or an incremental store of visit values.

    All stages of a chain use the same snapshot of log files, even if new files arrive meanwhile.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        if settings.stages:
            require_file_location(location)
        self._spark = spark
        self._location = location
        self._settings = settings
        self._from_store = is_store(spark, location)

    def visit_values(self) -> DataFrame:
        """Return one value per visit and page."""
        if self._from_store:
            return read_stored_visit_values(self._spark, self._location, self._settings)
        return self._kept(
            "visit_values", lambda: self._clickstream().per_user(visit_values)
        )

    def page_stats(self) -> DataFrame:
        """Return `value_stats` for every page."""
        return self._kept("page_stats", lambda: value_stats(self.visit_values()))

    def visit_summaries(self) -> DataFrame:
        """Return one row per visit from `summarize_visits`. Not available from a store."""
        return self._kept(
            "visit_summaries", lambda: self._clickstream().per_user(summarize_visits)
        )

    def attempts(self) -> Iterator[tuple[str, str, bool]]:
        """Yield (stage, path, whether this chain reads it) for each write attempt in `stages`."""
        active_attempts = {
            f"{FOLDER}/{log}": CachedLog(
                log, df, self._location, self._settings
            ).attempts_in_use()
            for log, df in self._logs.items()
        }
        active_attempts |= {stage: {self._finished(stage)} for stage in _STAGES}
        for stage, attempt_ids in active_attempts.items():
            for attempt_dir in filesystem.find(
                self._spark, self._settings.stages, f"{stage}/*/*"
            ):
                yield stage, attempt_dir, attempt_dir.rsplit("/", 1)[1] in attempt_ids

    def _clickstream(self) -> Clickstream:
        logs = self._logs
        location = self._location
        settings = self._settings
        if not settings.stages:
            return Clickstream.from_logs(logs, settings, location=location)
        return Clickstream.from_kept(
            refresh_cached_logs(logs, location, settings), settings
        )

    def _kept(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's output, using the cache if enabled and populating it on a miss.

        Each attempt writes to its own directory and then adds a completion marker, so partial
        output from an interrupted job is never read and concurrent jobs do not conflict.
        """
        if self._from_store or not self._settings.stages:
            return compute()
        version_dir = filesystem.join(self._settings.stages, stage, self._version)
        if attempt_id := self._finished(stage):
            attempt_dir = filesystem.join(version_dir, attempt_id)
            logger.info("reading %s from %s", stage, attempt_dir)
        else:
            attempt_dir = filesystem.join(version_dir, uuid.uuid4().hex)
            logger.info("keeping %s in %s", stage, attempt_dir)
            compute().write.parquet(filesystem.join(attempt_dir, "rows"))
            filesystem.make_folder(
                self._spark, filesystem.join(attempt_dir, FINISHED_MARKER)
            )
        return self._spark.read.parquet(
            filesystem.escape_glob(filesystem.join(attempt_dir, "rows"))
        )

    def _finished(self, stage: str) -> str | None:
        """Return the id of a completed attempt for the stage's current version, or None."""
        pattern = f"{stage}/{self._version}/*/{FINISHED_MARKER}"
        marker_paths = filesystem.find(self._spark, self._settings.stages, pattern)
        return marker_paths[0].split("/")[-2] if marker_paths else None

    @cached_property
    def _logs(self) -> Logs:
        return read_logs(self._spark, self._location, settings=self._settings)

    @cached_property
    def _version(self) -> str:
        period, settings_dict = self._settings.period, vars(self._settings)
        return digest(
            _FORMAT_VERSION,
            filesystem.qualify_path(self._spark, self._location),
            {log: partition_versions(df, period) for log, df in self._logs.items()},
            {
                name: value
                for name, value in settings_dict.items()
                if name not in _NEUTRAL_SETTINGS
            },
        )
