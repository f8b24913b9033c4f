"""Data quality audits of the raw logs: rejected, late, duplicate, unclassified and outlier data."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import DEFAULTS, Settings
from pageworth.functions.times import days_late
from pageworth.functions.urls import site_section
from pageworth.operators.cleaning import (
    PAGE_KEYS,
    event_time,
    first_failed_rule,
    filter_valid_rows,
    with_page,
)
from pageworth.operators.clickstream import Clickstream, read_cleaned
from pageworth.operators.timeline import PAGE_CHANGED, build_view_events, kept_views
from pageworth.runtime import run_concurrently, materialize, output_folder, union_all
from pageworth.sources.literals import literal_rows
from pageworth.sources.logs import EVENT_LOGS, read_log, read_logs


def cleaning_audit(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each log's raw rows by outcome: kept, or the first cleaning rule that they fail.

    A sudden change in an outcome's `share` of its log suggests an upstream logging change.

    Rejected rows are written to `output/rejected/<log>` with their `outcome`.
    """
    folder = output_folder(spark, output, "rejected")

    def audit_log(log: str, rows: DataFrame) -> DataFrame:
        rejected = _rejected_rows(log, rows, settings, location)
        path = filesystem.join(folder, log)
        rejected.write.parquet(path)
        saved_rejected = spark.read.schema(rejected.schema).parquet(path)
        # Derive the kept count as total minus rejected, so the log needs a count, not a full rescan.
        count_deltas = union_all(
            rows.selectExpr("'kept' AS outcome", "1 AS entry"),
            saved_rejected.selectExpr(
                "stack(2, outcome, 1, 'kept', -1) AS (outcome, entry)"
            ),
        )
        return count_deltas.withColumn("log", F.lit(log))

    logs = read_logs(spark, location, settings=settings)
    audits = run_concurrently(
        spark, *(partial(audit_log, log, rows) for log, rows in logs.items())
    )
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("log"))
    return (
        union_all(*audits)
        .groupBy("log", "outcome")
        .agg(F.expr("sum(entry) AS row_count"))
        .filter("row_count > 0")
        .withColumn("share", share)
    )


def log_delivery_profile(
    spark: SparkSession, location: str, source_tz: str = DEFAULTS.source_tz
) -> DataFrame:
    """Count late-arriving and duplicate rows per event log and day, before cleaning.

    The report double-counts duplicate clicks and misses rows that land in a partition after the
    reporting period. `repeated_rows` counts exact duplicates, excluding the first occurrence. A row
    is late if its `day` partition is later than its event date.
    """
    lateness = days_late(F.col("day"), F.col("eventtime"), source_tz).alias("days_late")
    distinct_rows = [
        rows.filter("day IS NOT NULL")
        .groupBy(*rows.columns)
        .count()
        .select(F.lit(log).alias("log"), "day", "count", lateness)
        for log, rows in read_logs(spark, location, EVENT_LOGS).items()
    ]
    by_log_and_day = union_all(*distinct_rows).groupBy("log", "day")
    return by_log_and_day.agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count - 1) AS repeated_rows"),
        F.expr("sum(if(days_late > 0, count, 0)) AS late_rows"),
        F.expr("max(days_late) AS max_days_late"),
    )


def unclassified_sections(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the traffic that matches no URL rule, by site section.

    A `section` is the first segment of a path. Its `top_path` is its most requested path and a good
    starting point for a new rule.
    """
    valid = filter_valid_rows(
        read_log(spark, location, "page_views", settings), "page_views", settings
    )
    return (
        with_page(valid, settings)
        .filter("request IS NOT NULL AND page_type IS NULL")
        .withColumn("section", site_section("path"))
        .groupingSets(
            [("section", "path"), ("section", "user_id")], "section", "path", "user_id"
        )
        .count()
        .groupBy("section")
        .agg(
            F.expr("sum(count) FILTER (WHERE path IS NOT NULL) AS requests"),
            F.expr("count(user_id) AS users"),
            F.expr("count(path) AS paths"),
            F.expr(
                "min(if(path IS NULL, NULL, struct(-count, path))).path AS top_path"
            ),
        )
    )


def heavy_users(
    spark: SparkSession, location: str, top: int = 100, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the most active users to detect crawlers and shared cookies that distort page values.

    Many `kept_views` with few `visits` and no `revenue` indicate a crawler.

    Users are ranked by view count first, so only the top users' events need to be sorted.
    """
    views, clicks, visits = read_cleaned(spark, location, settings)
    # The rollup's grand total is the largest count, so it sorts first.
    counts = (
        views.rollup("user_id")
        .count()
        .orderBy(F.desc("count"), "user_id")
        .take(top + 1)
    )
    top_users = [
        (user_id, rank, count, count / counts[0]["count"])
        for rank, (user_id, count) in enumerate(counts[1:], start=1)
    ]
    is_top_user = F.col("user_id").isin([user_id for user_id, *_ in top_users])
    user_views = materialize(
        views.filter(is_top_user).select("user_id", "event_time", *PAGE_KEYS)
    )
    activity = union_all(
        Clickstream.from_cleaned(settings, user_views)
        .per_user(kept_views)
        .select("user_id", "copies"),
        visits.filter(is_top_user).select("user_id", "visit_id"),
        clicks.filter(is_top_user).select("user_id", "price"),
    )
    profiles = activity.groupBy("user_id").agg(
        F.expr("sum(copies) AS kept_views"),
        F.expr("count(visit_id) AS visits"),
        F.expr("coalesce(sum(price), 0D) AS revenue"),
    )
    ranking_schema = "user_id string, user_rank int, views bigint, view_share double"
    return literal_rows(spark, top_users, ranking_schema).join(profiles, "user_id")


def _rejected_rows(
    log: str, rows: DataFrame, settings: Settings, location: str | None = None
) -> DataFrame:
    """Return the rejected raw rows with the reason in `outcome`. Each URL is classified once."""
    labeled = rows.withColumn("outcome", first_failed_rule(log, settings))
    invalid = labeled.filter("outcome IS NOT NULL")
    if log != "page_views":
        return invalid
    valid = filter_valid_rows(rows, log, settings).select("*", event_time(settings))
    requests = with_page(valid, settings).withColumn(
        "has_page", F.isnotnull("page_type")
    )
    clickstream = Clickstream.from_logs({log: rows}, settings, location=location)
    cohort = replace(clickstream, views=requests)
    views = build_view_events(
        cohort, ["eventtime", "day", "hour", "status"], ["has_page"]
    )
    outcome = f"CASE WHEN NOT has_page THEN 'no_page' WHEN NOT ({PAGE_CHANGED}) THEN 'reload' END"
    dropped = views.withColumn("outcome", F.expr(outcome)).filter("outcome IS NOT NULL")
    return union_all(invalid, dropped).select(*rows.columns, "outcome")
