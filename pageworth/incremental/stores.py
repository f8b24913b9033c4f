"""Result tables and their incremental updates for each step (batch) of new rows.

Each table is written at most once per step, from the state of its upstream tables at that step.
Steps are therefore idempotent and can be rerun after an interruption at any point.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import DEFAULTS, Settings
from pageworth.functions.times import round_down
from pageworth.incremental.history import RecomputeScope, History
from pageworth.incremental.partitions import (
    prepare_bulk_load,
    hash_bucket_expr,
    by_day,
    by_time,
)
from pageworth.operators.attribution import VISIT_KEYS, visit_values
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.intervals import sessionize
from pageworth.operators.layouts import TimeSlices
from pageworth.operators.lookups import (
    broadcast_if_small,
    join_few,
    look_up_few,
    prefilter_by_keys,
)
from pageworth.operators.statistics import pool_stats, value_stats
from pageworth.operators.timeline import join_to_visits, kept_views, partition_clicks
from pageworth.operators.visits import click_totals
from pageworth.runtime import (
    run_concurrently,
    materialize,
    scans_of_at_most,
    scratch_folder,
    scratch_scope,
    union_all,
)
from pageworth.sources.logs import is_catalog_location
from pageworth.sources.tables import StoredTable

# Tasks sort the log rows they scan, which take about 10x their file size in memory.
MAX_SCAN_BYTES = 24 * 2**20

_PAGE_SCHEMA = {"page_type": "int", "page_id": "string"}
_STATS_SCHEMA = {
    "mean_value": "double",
    "n": "bigint",
    "n_positive": "bigint",
    "sd": "double",
}
# Increment whenever the table format changes, so that stores in an older format are rejected.
_FORMAT_VERSION = 2
_FINGERPRINT_SETTINGS = (
    "period",
    "source_tz",
    "zoned_times",
    "page_rules",
    "ok_status",
    "hour",
    "pricing",
    "view_grace_s",
    "session_gap_s",
    "store_days",
    "store_buckets",
)


def open_store(
    spark: SparkSession, path: str | None, job: str, settings: Settings
) -> str:
    """Return the store directory for `job`: `path` if given, otherwise a new scratch directory.

    Stored rows were cleaned using the job and settings of the first run, so a different job or
    different settings are rejected.
    """
    if path is None:
        return scratch_folder(spark)
    marker = f"built-by-{job}-{_fingerprint(settings)}"
    _validate_store_marker(spark, path, marker)
    filesystem.make_folder(spark, filesystem.join(path, marker))
    return str(path)


def is_store(spark: SparkSession, location: str) -> bool:
    return not is_catalog_location(location) and filesystem.holds(
        spark, location, "built-by-*"
    )


def read_stored_visit_values(
    spark: SparkSession, store: str, settings: Settings
) -> DataFrame:
    """Read the visit values written by a refresh, backfill or stream with the same settings."""
    _validate_store_marker(spark, store, _fingerprint(settings))
    table = VisitValues(spark, store, settings).table
    if not table.steps():
        raise ValueError(f"{store} holds no visit values")
    return table.read()


def _fingerprint(settings: Settings) -> str:
    hash_inputs = [
        _FORMAT_VERSION,
        *(getattr(settings, name) for name in _FINGERPRINT_SETTINGS),
    ]
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def _validate_store_marker(spark: SparkSession, path: str, ending: str) -> None:
    if any(
        not marker.endswith(ending)
        for marker in filesystem.find(spark, path, "built-by-*")
    ):
        setting_names = ", ".join(_FINGERPRINT_SETTINGS)
        raise ValueError(
            f"{path} was built with another job, table format or {setting_names}"
        )


class RecomputedStore(ABC):
    """Base class for a `table` whose affected rows are recomputed from the history at each step."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    time: str

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.history = History(spark, filesystem.join(path, "history"), settings)
        table_path = filesystem.join(path, self.name)
        span_fn = by_day if self.columns[self.time] == "date" else by_time
        self.table = StoredTable(
            spark,
            table_path,
            self.columns,
            self.key,
            sorted_by=self.time,
            span=span_fn(self.time, settings),
            bucket=hash_bucket_expr(["user_id"], settings),
        )

    @abstractmethod
    def compute(self, cohort: Cohort) -> DataFrame:
        """Compute the table's rows for a cohort."""

    @abstractmethod
    def stale(self, scope: RecomputeScope) -> DataFrame:
        """Return the stored rows that a step may change, scanning only their partitions."""

    def take_in(self, rows: DataFrame, step: int) -> None:
        """Idempotently ingest rows from `to_history_rows` as `step`, then update the table."""
        history_table = self.history.rows
        with scans_of_at_most(self.spark, MAX_SCAN_BYTES):
            history_table.write(
                step, prepare_bulk_load(history_table, rows, self.history.settings)
            )
            self.catch_up()

    def catch_up(self) -> None:
        """Complete all pending steps whose rows are already in the history."""
        ingested_steps = self.history.rows.steps()
        completed_steps = set(self.table.steps()) & set(self.history.indexed_steps())
        for step in ingested_steps:
            if step in completed_steps:
                continue
            if step != ingested_steps[0]:
                self.history.index_days(step)
            index_task = partial(self.history.add_to_index, step)
            update_task = partial(self._update, step)
            run_concurrently(self.spark, index_task, update_task)

    @scratch_scope()
    def _update(self, step: int) -> None:
        scope = self.history.affected_by(step)
        new_rows = scope.clickstream.per_user(self.compute)
        if scope.users is None:
            self.table.write(step, self._first_rows(scope.clickstream, new_rows))
        else:
            self.table.replace(step, self.stale(scope), new_rows)

    def _first_rows(self, cohort: Cohort, new_rows: DataFrame) -> DataFrame:
        return new_rows


class DeduplicatedViews(RecomputedStore):
    """Page views with reloads removed."""

    name = "kept_views"
    columns = {
        "user_id": "string",
        "event_time": "bigint",
        "request": "string",
        **_PAGE_SCHEMA,
    }
    key = ("user_id", "event_time", *PAGE_KEYS)
    time = "event_time"

    def compute(self, cohort: Cohort) -> DataFrame:
        # A view without a request is not recomputed; it is only used for reload detection.
        return kept_views(cohort, with_requests=True).filter("request IS NOT NULL")

    def stale(self, scope: RecomputeScope) -> DataFrame:
        start_times = scope.users.select("user_id", "needed_from")
        rows = self.table.read(
            parts=self.table.parts_from(start_times.toDF("user_id", "event_time"))
        )
        recent_rows = rows.filter(F.col("event_time") >= F.lit(scope.first_time))
        return look_up_few(recent_rows, start_times, ["user_id"]).filter(
            "event_time >= needed_from"
        )


class PerVisitStore(RecomputedStore):
    """Base class for tables in which each row belongs to one visit."""

    time = "day"

    def stale(self, scope: RecomputeScope) -> DataFrame:
        rows = self.table.read(parts=self.table.parts_of(scope.clickstream.visits))
        recent_rows = rows.filter(F.col("day") >= F.lit(scope.first_visit_day))
        return join_few(
            recent_rows, scope.clickstream.visits, ["visit_id"], "left_semi"
        )

    def _first_rows(self, cohort: Cohort, new_rows: DataFrame) -> DataFrame:
        """Skip the pre-write shuffle if aggregating across time slices already caused one."""
        if isinstance(cohort.layout, TimeSlices):
            return prepare_bulk_load(self.table, new_rows, cohort.settings)
        return new_rows


class VisitRevenue(PerVisitStore):
    """Click counts and revenue for each visit with at least one click."""

    name = "visit_revenue"
    columns = {
        "visit_id": "bigint",
        "user_id": "string",
        "day": "date",
        "cpc_count": "bigint",
        "cpa_count": "bigint",
        "revenue": "double",
    }
    key = ("visit_id",)

    def compute(self, cohort: Cohort) -> DataFrame:
        visit_clicks = join_to_visits(cohort, partition_clicks(cohort))
        return visit_clicks.groupBy(*VISIT_KEYS).agg(*click_totals())


class VisitValues(PerVisitStore):
    """The value of each page in each visit."""

    name = "visit_values"
    columns = {
        "visit_id": "bigint",
        **_PAGE_SCHEMA,
        "user_id": "string",
        "day": "date",
        "views": "bigint",
        "visit_value": "double",
    }
    key = ("visit_id", *PAGE_KEYS)

    def compute(self, cohort: Cohort) -> DataFrame:
        return visit_values(cohort)


class DailyPageStats(VisitValues):
    """Visit values plus `daily` page statistics, recomputed only for each page's changed days."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, path, settings)
        table_path = filesystem.join(path, "daily_page_stats")
        schema = {"day": "date", **_PAGE_SCHEMA, **_STATS_SCHEMA}
        partitioning = {
            "span": by_day("day", settings),
            "bucket": hash_bucket_expr(PAGE_KEYS, settings),
        }
        self.daily = StoredTable(
            spark,
            table_path,
            schema,
            ("day", *PAGE_KEYS),
            sorted_by="day",
            **partitioning,
        )

    def catch_up(self) -> None:
        super().catch_up()
        for step in self.daily.steps_behind(self.table):
            self._update_days(step)

    @scratch_scope()
    def _update_days(self, step: int) -> None:
        key = self.daily.key
        if not self.daily.steps():
            self.daily.write(step, value_stats(self.table.read(step), key))
            return
        changed_keys = materialize(self.table.changes(step).select(key).distinct())
        # Safe to collect: only visits within the configured period are counted.
        (days,) = changed_keys.agg(F.collect_set("day")).first()
        spans = {p.span for p in self.table.parts(step)}
        values = self.table.read(
            step, {p for p in self.table.parts() if p.span in spans}
        )
        stored = self.daily.read(parts=self.daily.parts_of(changed_keys))
        values, stored = (
            rows.filter(F.col("day").isin(days)) for rows in (values, stored)
        )
        # Aggregate before the exact join to avoid shuffling individual visit values.
        recomputed = value_stats(prefilter_by_keys(values, changed_keys, key), key)
        recomputed = recomputed.join(broadcast_if_small(changed_keys), key)
        self.daily.replace(step, join_few(stored, changed_keys, key), recomputed)


class PageStats(DailyPageStats):
    """Daily statistics plus their pooled totals in `pages`, recomputed only for changed pages."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, path, settings)
        table_path = filesystem.join(path, "page_stats")
        bucket = hash_bucket_expr(PAGE_KEYS, settings)
        self.pages = StoredTable(
            spark,
            table_path,
            {**_PAGE_SCHEMA, **_STATS_SCHEMA},
            PAGE_KEYS,
            bucket=bucket,
        )

    def catch_up(self) -> None:
        super().catch_up()
        for step in self.pages.steps_behind(self.daily):
            changes = self.daily.changes(step)
            buckets = {p.bucket for p in self.daily.parts(step)}
            daily_stats, stored = (
                table.read(step, {p for p in table.parts() if p.bucket in buckets})
                for table in (self.daily, self.pages)
            )
            daily_stats, stored = (
                rows.join(changes, list(PAGE_KEYS), "left_semi")
                for rows in (daily_stats, stored)
            )
            self.pages.replace(step, stored, pool_stats(daily_stats))


class Sessions:
    """Inactivity-based sessions. New views merge into stored sessions, so no history is needed."""

    columns = {
        "user_id": "string",
        "first_time": "bigint",
        "last_time": "bigint",
        "views": "bigint",
    }
    key = ("user_id", "first_time")

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        table_path = filesystem.join(path, "sessions")
        layout = {
            "sorted_by": "last_time",
            "bucket": hash_bucket_expr(["user_id"], settings),
        }
        self.table = StoredTable(spark, table_path, self.columns, self.key, **layout)

    @scratch_scope()
    def take_in(self, views: DataFrame, step: int) -> None:
        """Idempotently merge classified views into the table as `step`."""
        if step in self.table.steps():
            return
        new_views = materialize(
            views.selectExpr(
                "user_id", "event_time", "event_time AS last_time", "1L AS views"
            )
        )
        candidate_sessions = (
            self._reachable(new_views) if self.table.steps() else self.table.read()
        )
        activity = union_all(
            new_views, candidate_sessions.withColumnRenamed("first_time", "event_time")
        )
        # Even very active users have few sessions, so choose the layout from the new views alone.
        clickstream = Clickstream.from_cleaned(self.settings, views=new_views)
        merged_sessions = replace(clickstream, views=activity).per_user(self._merge)
        self.table.replace(step, candidate_sessions, merged_sessions)

    def _reachable(self, new_views: DataFrame) -> DataFrame:
        """Return stored sessions that end late enough to merge with a new view by the same user."""
        cutoff = F.expr(f"min(event_time) - {self.settings.session_gap_s} AS since")
        users = materialize(new_views.groupBy("user_id").agg(cutoff))
        (min_cutoff,) = users.agg(F.min("since")).first()
        stored = self.table.read(parts=self.table.parts_of(users))
        recent_sessions = stored.filter(F.col("last_time") >= F.lit(min_cutoff))
        return materialize(
            recent_sessions.join(users, "user_id")
            .filter("last_time >= since")
            .drop("since")
        )

    def _merge(self, cohort: Cohort) -> DataFrame:
        partitioned_views = cohort.layout.place(cohort.views, views=F.sum)
        return sessionize(
            cohort.layout, partitioned_views, self.settings.session_gap_s, views=F.sum
        )


class HourlyRevenue:
    """Click counts and revenue by clock hour and click type. New clicks increment the totals."""

    columns = {
        "hour_start": "bigint",
        "event": "string",
        "click_count": "bigint",
        "revenue": "double",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_path = filesystem.join(path, "hourly_revenue")
        self.table = StoredTable(
            spark, table_path, self.columns, ("hour_start", "event")
        )

    def take_in(self, clicks: DataFrame, step: int) -> None:
        """Idempotently add priced clicks to the table as `step`."""
        new_clicks = clicks.withColumn(
            "hour_start", round_down(F.col("event_time"), 3600)
        ).selectExpr(
            *self.table.key,
            "1L AS click_count",
            "coalesce(price, 0D) AS revenue",
            "true AS is_new",
        )
        hourly_groups = union_all(new_clicks, self.table.read()).groupBy(
            *self.table.key
        )
        totals = hourly_groups.agg(
            F.expr("sum(click_count) AS click_count"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("any(is_new) AS has_changed"),
        )
        self.table.write(step, totals.filter("has_changed"))
