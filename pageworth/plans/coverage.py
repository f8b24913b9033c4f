"""Reconcile the visit log with the event logs, and repair overlapping or missing visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.functions.times import local_date
from pageworth.operators.attribution import VISIT_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.intervals import merge_visits, sessionize, visit_overlaps
from pageworth.operators.sequences import agg_cumulative
from pageworth.operators.timeline import (
    IS_VIEW,
    PAGE_CHANGED,
    all_views,
    join_to_visits,
    kept_views,
    partition_clicks,
    visit_events,
)
from pageworth.runtime import union_all

# Inclusive upper bounds, in seconds, of the buckets for the lag from a view to the next visit start.
LAG_BANDS = (10, 30, 60, 120, 300)


def visits_without_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize visits with no views per day, including the cause and their unattributed revenue.

    Of the visits in `without_views`, `only_reloads` counts those whose views were all dropped as
    reloads, and `with_clicks` counts those that contain a click.
    """

    def summarize_visits(cohort: Cohort) -> DataFrame:
        views = all_views(cohort).withColumn("kept", F.expr(PAGE_CHANGED))
        timeline = join_to_visits(cohort, views, partition_clicks(cohort), how="right")
        return timeline.groupBy(*VISIT_KEYS).agg(
            F.expr("count_if(kept) = 0 AS unseen"),
            F.expr(f"any({IS_VIEW}) AS has_requests"),
            F.expr(f"any(NOT {IS_VIEW}) AS has_clicks"),
            F.expr("sum(amount) AS revenue"),
        )

    visits = Clickstream.read(spark, location, settings).per_user(summarize_visits)
    return visits.groupBy("day").agg(
        F.expr("count(*) AS visits"),
        F.expr("count_if(unseen) AS without_views"),
        F.expr("count_if(unseen AND has_requests) AS only_reloads"),
        F.expr("count_if(unseen AND has_clicks) AS with_clicks"),
        F.expr("coalesce(sum(revenue) FILTER (WHERE unseen), 0D) AS revenue"),
        F.expr("count_if(unseen) / count(*) AS share"),
    )


def view_lag_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket views by how long before a visit's start they are logged, to tune the grace period.

    A kept view's `band` is "inside" if it falls within a visit. Otherwise it is the range of seconds
    until the user's next visit starts, or "none" if there is no later visit.
    """

    def bucket_lags(cohort: Cohort) -> DataFrame:
        # Emit two marker rows per visit, so a forward and a backward pass replace a range join.
        visit_markers = cohort.visits.filter("visit_end IS NOT NULL").selectExpr(
            "user_id",
            """stack(
                2, visit_start, visit_end, NULL, try_subtract(visit_start, 1), NULL, visit_start
            ) AS (event_time, open_until, next_start)""",
        )
        layout = cohort.layout
        events = union_all(kept_views(cohort), layout.place(visit_markers))
        events = layout.sequences([], []).fold(
            events, open_until=agg_cumulative(F.max, "open_until")
        )
        reverse_order = layout.sequences([], [], descending=True)
        events = reverse_order.fold(
            events, next_start=agg_cumulative(F.min, "next_start")
        )
        return events.filter(IS_VIEW).select("page_type", _lag_band().alias("band"))

    views = Clickstream.read(
        spark, location, settings, ["page_views", "visits"]
    ).per_user(bucket_lags)
    share = F.col("views") / F.sum("views").over(Window.partitionBy("page_type"))
    counts = views.groupBy("page_type", "band").agg(F.expr("count(*) AS views"))
    return counts.withColumn("share", share)


def revenue_reconciliation(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the click logs with the report: attributed, unattributed and double-counted revenue.

    A click's `outcome` indicates whether it follows a view in any visit, matches only visits with no
    earlier view, or matches no visit. `revenue` counts each click once, and `timeline_revenue` once
    per matching visit.
    """

    def match_clicks(cohort: Cohort) -> DataFrame:
        group_keys = [*cohort.layout.keys, "event_time", "event"]
        clicks = partition_clicks(cohort).groupBy(*group_keys)
        clicks = clicks.agg(
            F.expr("sum(copies) AS copies"), F.expr("sum(amount) AS amount")
        )
        timeline = cohort.layout.sequences(["visit_id"], []).fold(
            join_to_visits(cohort, kept_views(cohort), clicks, how="left"),
            credited=agg_cumulative(F.max, f"{IS_VIEW} AND visit_id IS NOT NULL"),
        )
        grouped = timeline.filter(f"NOT {IS_VIEW}").groupBy(
            *group_keys, "copies", "amount"
        )
        return grouped.agg(
            F.expr("count(visit_id) AS holders"), F.expr("any(credited) AS credited")
        )

    outcome = """CASE
        WHEN credited THEN 'credited' WHEN holders > 0 THEN 'no_earlier_view' ELSE 'outside_visits'
    END AS outcome"""
    click_date = local_date(F.col("event_time"), settings.source_tz).alias("click_date")
    clicks_by_second = Clickstream.read(spark, location, settings).per_user(
        match_clicks
    )
    return clicks_by_second.groupBy(click_date, "event", F.expr(outcome)).agg(
        F.expr("sum(copies) AS click_count"),
        F.expr("coalesce(sum(amount), 0D) AS revenue"),
        F.expr("coalesce(sum(amount * nullif(holders, 0)), 0D) AS timeline_revenue"),
    )


def overlapping_visits(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of overlapping visits by the same user, which can double-count events.

    Views and clicks use different time windows, so the overlap in seconds is reported for each. The
    output is quadratic in a user's concurrent visits, unlike that of `merge_overlapping_visits`.
    """
    return Clickstream.read(spark, location, settings, ["visits"]).per_user(
        visit_overlaps
    )


def merge_overlapping_visits(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each user's transitively overlapping visits, so that no click is double-counted.

    The merged visit spans all its `members` and takes their smallest id. Visits that only share a
    boundary are not merged, and those without a positive duration are excluded.
    """
    return Clickstream.read(spark, location, settings, ["visits"]).per_user(
        merge_visits
    )


def recover_missing_visits(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize the views and clicks that match no visit, to recover visits missing from the log.

    A session ends when the gap between unmatched events exceeds `session_gap_s` seconds.
    """

    def sessionize_unmatched(cohort: Cohort) -> DataFrame:
        unmatched_events = visit_events(cohort, how="left_anti").selectExpr(
            *cohort.layout.keys,
            "event_time",
            "event_time AS last_time",
            f"if({IS_VIEW}, copies, 0) AS views",
            f"if({IS_VIEW}, 0, copies) AS click_count",
            "coalesce(amount, 0D) AS revenue",
        )
        aggregations = dict.fromkeys(["views", "click_count", "revenue"], F.sum)
        return sessionize(
            cohort.layout, unmatched_events, settings.session_gap_s, **aggregations
        )

    return Clickstream.read(spark, location, settings).per_user(sessionize_unmatched)


def _lag_band() -> Column:
    band = F.when(F.expr("event_time < open_until"), "inside").when(
        F.isnull("next_start"), "none"
    )
    for low, high in zip((0, *LAG_BANDS), LAG_BANDS):
        band = band.when(
            F.expr(f"next_start <= event_time + {high}"), f"{low + 1}-{high}"
        )
    return band.otherwise(f"over {LAG_BANDS[-1]}")
