"""Streaming jobs that incrementally update a stored result as log files arrive.

Each job takes the log location and a `store`, the directory for its tables and checkpoint.
Restarted with the same store, a job resumes from the checkpoint without losing or duplicating rows.
Without a store it starts from scratch in a temporary directory.

Rows can arrive days late and must not be dropped, so no job sets a watermark. The resulting
unbounded state is persisted in tables rather than in the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pageworth import filesystem
from pageworth.config import DEFAULTS, Settings
from pageworth.incremental.history import to_history_rows
from pageworth.incremental.stores import (
    HourlyRevenue,
    DeduplicatedViews,
    PageStats,
    Sessions,
    VisitRevenue,
    open_store,
)
from pageworth.operators.cleaning import PAGE_KEYS, classify_views, price_clicks
from pageworth.runtime import run_concurrently
from pageworth.sources.logs import ALL_LOGS, CLICK_LOGS, Logs, stream_log


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per log in a micro-batch; defaults to all new files.
        every_s: processing-time trigger interval in seconds. By default the job processes the
            available data and then returns.
    """

    files_per_batch: int | None = None
    every_s: int | None = None

    def read(
        self,
        spark: SparkSession,
        location: str,
        logs: Sequence[str],
        settings: Settings,
    ) -> Logs:
        read_stream = partial(
            stream_log, files_per_batch=self.files_per_batch, settings=settings
        )
        readers = [partial(read_stream, spark, location, log) for log in logs]
        return dict(zip(logs, run_concurrently(spark, *readers)))

    def run(self, writer: DataStreamWriter, store: str) -> None:
        if self.every_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_s} seconds")
        query = writer.option(
            "checkpointLocation", filesystem.join(store, "progress")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP = TriggerConfig()


def stream_view_ingest(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append classified views to a table partitioned by day, and profile that table.

    Writes to `store/views`. Returns one row per day and page type for monitoring the feed.
    """
    store = open_store(spark, store, "stream_view_ingest", settings)
    table_path = filesystem.join(store, "views")
    logs = pace.read(spark, location, ["page_views"], settings)
    views = classify_views(logs["page_views"], settings)
    # Rebalance so a small day partition gets one file per batch and a large one is split across tasks.
    views = views.select("user_id", "event_time", "request", *PAGE_KEYS, "day").hint(
        "rebalance", "day"
    )
    pace.run(
        views.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", table_path),
        store,
    )
    return (
        spark.read.schema(views.schema)
        .parquet(table_path)
        .groupBy("day", "page_type")
        .agg(
            F.expr("count(*) AS views"),
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("count(DISTINCT page_id) AS distinct_pages"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
        )
    )


def stream_hourly_revenue(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally aggregate clicks and revenue by event-time hour, including late clicks."""
    store = open_store(spark, store, "stream_hourly_revenue", settings)
    revenue = HourlyRevenue(spark, store)
    clicks = price_clicks(
        *pace.read(spark, location, CLICK_LOGS, settings).values(), settings
    )
    pace.run(clicks.writeStream.foreachBatch(revenue.take_in), store)
    return revenue.table.read()


def stream_collapse_reloads(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Deduplicate views by dropping reloads, updating earlier results when a view arrives late."""
    store = open_store(spark, store, "stream_collapse_reloads", settings)
    deduplicated_views = DeduplicatedViews(spark, store, settings)
    logs = pace.read(spark, location, ["page_views"], settings)
    history = to_history_rows(logs, settings, with_requests=True)
    pace.run(history.writeStream.foreachBatch(deduplicated_views.take_in), store)
    return deduplicated_views.table.read()


def stream_visit_revenue(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally aggregate clicks and revenue per visit, regardless of arrival order.

    Visits without clicks are omitted.
    """
    store = open_store(spark, store, "stream_visit_revenue", settings)
    revenue = VisitRevenue(spark, store, settings)
    history = to_history_rows(
        pace.read(spark, location, [*CLICK_LOGS, "visits"], settings), settings
    )
    pace.run(history.writeStream.foreachBatch(revenue.take_in), store)
    return revenue.table.read().drop("day")


def stream_sessions(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Sessionize the access log by inactivity gap. A late view can merge two sessions.

    Sessions are available long before the visit counter's data arrives. A session ends after more
    than `session_gap_s` seconds of inactivity; open sessions are included in the result.
    """
    store = open_store(spark, store, "stream_sessions", settings)
    sessions = Sessions(spark, store, settings)
    logs = pace.read(spark, location, ["page_views"], settings)
    views = classify_views(logs["page_views"], settings)
    activity = views.select("user_id", "event_time")
    pace.run(activity.writeStream.foreachBatch(sessions.take_in), store)
    return sessions.table.read()


def stream_page_values(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update per-page statistics from all four logs.

    After each micro-batch the table equals `page_diagnostics` over all data ingested so far.
    """
    store = open_store(spark, store, "stream_page_values", settings)
    stats = PageStats(spark, store, settings)
    history = to_history_rows(pace.read(spark, location, ALL_LOGS, settings), settings)
    pace.run(history.writeStream.foreachBatch(stats.take_in), store)
    return stats.pages.read()
