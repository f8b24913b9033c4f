"""Persisted per-user daily activity statistics, so jobs can plan a layout without scanning the logs.

A profile stays small by storing detail only for loads of at least `resolution`. Lighter user-days
are sampled with probability proportional to their load and recorded with a load of `resolution`
(threshold sampling; Duffield, Lund and Thorup, "Learn More, Sample Less", 2005). Sums over any days
and logs are therefore unbiased, and also detect users with low but sustained activity.

Entries are keyed by the file version of each log partition. A changed partition has no matching
entries and is sampled from the log instead. The profile only affects the choice of layout, so an
inaccurate profile never changes results.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import DEFAULTS, Period, Settings
from pageworth.operators.cleaning import event_time, validation_rules
from pageworth.operators.hot_users import (
    SPANS,
    VISIT_LOAD,
    Activity,
    explode_spans,
    estimate_loads,
    aggregate_loads,
)
from pageworth.operators.layouts import PERIOD_MARGIN, plausible_time_range
from pageworth.operators.lookups import prefilter_by_keys
from pageworth.runtime import run_concurrently, materialize, scratch_scope, union_all
from pageworth.sources.literals import literal_rows
from pageworth.sources.logs import (
    Logs,
    is_catalog_location,
    period_predicate,
    user_column,
)
from pageworth.sources.portions import (
    digest,
    partition_predicate,
    partition_versions,
    version_of_day,
)
from pageworth.sources.sinks import replace_partitions

FOLDER = "load_profile"
RESOLUTION = 1000
# A job can use a profile only if `max_user_rows` is at least this multiple of its resolution.
_MIN_DRAWS_AT_LIMIT = 10

ENTRY_SCHEMA = (
    "day date, user_id string, span string, start bigint, load bigint, first_time bigint, "
    "last_time bigint, exact boolean"
)

logger = logging.getLogger(__name__)


class LoadProfile:
    """The load profile at `settings.profile`, falling back to the log location, if any."""

    def __init__(
        self, spark: SparkSession, location: str | None, settings: Settings = DEFAULTS
    ):
        self._spark, self._settings = spark, settings
        root = settings.profile or (
            None if location is None or is_catalog_location(location) else location
        )
        tz_hash = digest(settings.source_tz, settings.zoned_times)
        self._folder = root and filesystem.join(root, FOLDER, f"clock={tz_hash}")

    def loads(self, logs: Logs) -> DataFrame:
        """Return the period's loads for `choose_layout`, scanning only unprofiled partitions."""
        splits = [([], df) for df in logs.values()]
        if self._folder and filesystem.exists(self._spark, self._folder):
            splits = run_concurrently(
                self._spark, *(partial(self._split, *log) for log in logs.items())
            )
        load_dfs, activities = [], []
        for log, (folders, unprofiled) in zip(logs, splits):
            if folders:
                load_dfs.append(
                    filter_to_period(self._read(folders), log, self._settings.period)
                )
            if unprofiled is not None:
                unprofiled = unprofiled.filter(
                    validation_rules(log, self._settings)["out_of_range"]
                )
                activities.append(self._activity(log, unprofiled))
        if activities:
            load_dfs.append(estimate_loads(activities, self._settings))
        return union_all(*load_dfs)

    def refresh(
        self, log: str, df: DataFrame, resolution: int = RESOLUTION
    ) -> DataFrame:
        """Profile the new or changed partitions of a raw log and return all of its entries.

        Each partition's entries are written atomically, so an interrupted run is safe to retry.
        """
        if resolution < 1:
            raise ValueError(f"resolution must be at least 1, not {resolution}")
        if not self._folder:
            raise ValueError("logs in a catalog need a folder for their profile")
        folder = filesystem.join(self._folder, log, f"resolution={resolution}")
        versions = partition_versions(df)
        stored = {
            path.rsplit("=", 1)[1]
            for path in filesystem.find(self._spark, folder, "*=*")
        }
        if pending := {
            name: version for name, version in versions.items() if version not in stored
        }:
            with scratch_scope():
                entries = daily_loads(
                    self._activity(log, df.filter(partition_predicate(pending))),
                    resolution,
                )
                # Placeholder rows give empty partitions a folder, so they count as profiled.
                placeholders = literal_rows(
                    self._spark, list(zip(pending.values())), "version string"
                )
                entries = union_all(
                    entries.withColumn("version", version_of_day(pending)), placeholders
                )
                replace_partitions(
                    entries.hint("rebalance", "version"), folder, "version"
                )
        return self._read(
            filesystem.join(folder, f"version={version}")
            for version in versions.values()
        )

    def _split(self, log: str, df: DataFrame) -> tuple[list[str], DataFrame | None]:
        """Return the log's up-to-date profile folders for the period, and any unprofiled rows."""
        usable = self._usable(log)
        versions = partition_versions(df, self._settings.period) if usable else {}
        profiled = {
            name: usable[version]
            for name, version in versions.items()
            if version in usable
        }
        if versions and len(profiled) == len(versions):
            return list(profiled.values()), None
        logger.info(
            "sampling %s: %d portions have a current profile", log, len(profiled)
        )
        return list(profiled.values()), df.filter(~partition_predicate(profiled))

    def _usable(self, log: str) -> dict[str, str]:
        """Map each version to the profile folder with the coarsest acceptable resolution."""
        coarsest = coarsest_resolution(self._settings)
        paths = filesystem.find(
            self._spark, self._folder, f"{log}/resolution=*/version=*"
        )
        matches = (
            re.fullmatch(r".*/resolution=(\d+)/version=(\w+)", path) for path in paths
        )
        candidates = sorted(
            (int(match[1]), match[2], match[0]) for match in matches if match
        )
        return {
            version: path
            for resolution, version, path in candidates
            if resolution <= coarsest
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        """Read the folders as partitions of their parents, which avoids a file-listing job."""
        versions_by_parent: dict[str, list[str]] = {}
        for parent, version in (folder.rsplit("/version=", 1) for folder in folders):
            versions_by_parent.setdefault(parent, []).append(version)
        reader = self._spark.read.schema(f"{ENTRY_SCHEMA}, version string")
        entries = [
            reader.parquet(filesystem.escape_glob(parent)).filter(
                F.col("version").isin(versions)
            )
            for parent, versions in versions_by_parent.items()
        ]
        return (
            union_all(*entries or [reader.parquet()])
            .filter("span IS NOT NULL")
            .drop("version")
        )

    def _activity(self, log: str, df: DataFrame) -> Activity:
        """Extract user activity directly from a raw log, without reading or matching URLs."""
        with_user = df.filter(validation_rules(log, self._settings)["no_user"])
        if log == "visits":
            return Activity(
                with_user, user_column(log), F.col("utc_start_time"), VISIT_LOAD
            )
        return Activity(with_user, user_column(log), event_time(self._settings))


def coarsest_resolution(settings: Settings) -> float:
    """Return the largest resolution that still detects users exceeding `max_user_rows`."""
    return max(settings.max_user_rows / _MIN_DRAWS_AT_LIMIT, 1)


def filter_to_period(entries: DataFrame, log: str, period: Period) -> DataFrame:
    """Filter a log's entries to the period, dropping `stray` spans within its plausible time range."""
    earliest, latest = plausible_time_range(period)
    span_filter = f"span != 'stray' OR first_time < {earliest} OR last_time > {latest}"
    return entries.filter(period_predicate(log, period)).filter(span_filter)


def daily_loads(activity: Activity, resolution: int) -> DataFrame:
    """Build profile entries from activity with a `day` column: loads per user for each of `SPANS`.

    An entry is `exact` if its load is at least `resolution`; the rest are sampled low-load days.
    Loads are first summed per user-day, so only rows from busy days are shuffled by time.
    """
    df = activity.timed("day")
    is_time_outlier = (
        f"abs(time - unix_date(day) * 86400L) > {PERIOD_MARGIN.total_seconds():.0f}"
    )
    user_days = materialize(
        aggregate_loads(explode_spans(df, is_time_outlier, SPANS[:1]), "day")
        .filter(
            F.pmod(F.xxhash64("user_id", "day", "first_time"), resolution)
            < F.col("load")
        )
        .withColumn("exact", F.col("load") >= resolution)
        .withColumn("load", F.greatest("load", F.lit(resolution)))
    )
    busy = prefilter_by_keys(df, user_days.filter("exact"), ["day", "user_id"])
    peaks = aggregate_loads(
        explode_spans(busy, is_time_outlier, SPANS[1:]), "day"
    ).filter(F.col("load") >= resolution)
    return union_all(user_days, peaks.withColumn("exact", F.lit(True)))


def user_peaks(entries: DataFrame) -> DataFrame:
    """Aggregate the exact `entries` of one or more logs into total and peak loads per user."""

    def agg_for_span(span: str, aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE span = '{span}')"

    spans = entries.groupBy("user_id", "span", "start").agg(
        F.expr("sum(load) AS load"),
        F.expr("count(DISTINCT day) AS days"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )
    peak_exprs = (
        f"{agg_for_span(span, 'max(load)')} AS {span}_load"
        for span in ("slice", "second", "stray")
    )
    return spans.groupBy("user_id").agg(
        F.expr(f"{agg_for_span('history', 'max(load)')} AS load"),
        F.expr(f"{agg_for_span('history', 'max(days)')} AS busy_days"),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
        *map(F.expr, peak_exprs),
    )
