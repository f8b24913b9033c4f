"""Intermediate pipeline stages from raw logs to visit values, each exposed as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.incremental.chain import StageChain
from pageworth.operators.attribution import VISIT_KEYS, credited_views
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort, read_cleaned
from pageworth.operators.timeline import (
    PAGE_CHANGED,
    TIMELINE_COLUMNS,
    join_to_visits,
    build_view_events,
    kept_views,
    filter_visits_with_views,
    visit_events,
)
from pageworth.sources.logs import CLICK_LOGS

_VIEW_COLUMNS = ("user_id", "event_time", "request", *PAGE_KEYS)


def classified_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned access log, with each URL parsed into a page type and a page id.

    A request is included if its partition day is within the period, it loaded without error, it has
    a timestamp and a user, and it matches a URL rule. Reloads are not yet removed. `event_time` is
    in epoch seconds.
    """
    views_df, _, _ = read_cleaned(spark, location, settings, ["page_views"])
    return views_df.select(*_VIEW_COLUMNS)


def previous_pages(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every classified view with the user's previous page and a `reload` flag."""

    def flag_reloads(cohort: Cohort) -> DataFrame:
        return build_view_events(cohort).withColumn("reload", ~F.expr(PAGE_CHANGED))

    flagged_df = Clickstream.read(spark, location, settings, ["page_views"]).per_user(
        flag_reloads
    )
    return flagged_df.select(*_VIEW_COLUMNS, "prev_page_type", "prev_page_id", "reload")


def collapse_reloads(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate reloads and return the remaining views, each with the user's previous page.

    Reloads should not increase a page's weight, so only the first of a user's consecutive views of
    the same page is kept, regardless of the time between them.
    """
    clickstream = Clickstream.read(spark, location, settings, ["page_views"])
    deduplicated_df = clickstream.per_user(
        lambda cohort: kept_views(cohort, with_requests=True)
    )
    return deduplicated_df.select(*_VIEW_COLUMNS, "prev_page_type", "prev_page_id")


def priced_clicks(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both click logs priced in roubles, excluding fraudulent, staff and anonymous clicks.

    Pay-per-action clicks are limited to add-to-cart actions. `event` identifies the source log.
    Clicks with a missing amount are retained with a null `price`.
    """
    _, clicks_df, _ = read_cleaned(spark, location, settings, CLICK_LOGS)
    return clicks_df


def counted_visits(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the period's visits that have a known user, with start and end in epoch seconds."""
    _, _, visits_df = read_cleaned(spark, location, settings, ["visits"])
    return visits_df


def visit_timeline(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return views and clicks as one event table, with one row per event and matching visit.

    The logs share no visit id, so events are joined to visits on user and time range. Views have
    `event` "access" and price 0; clicks have no page. Events that match no visit are dropped.
    """

    def build_timeline(cohort: Cohort) -> DataFrame:
        return cohort.layout.unfold(visit_events(cohort, with_requests=True))

    return (
        Clickstream.read(spark, location, settings)
        .per_user(build_timeline)
        .select(*TIMELINE_COLUMNS)
    )


def viewed_visit_ids(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ids of visits with at least one view, without reading the click logs."""

    def get_visit_keys(cohort: Cohort) -> DataFrame:
        return join_to_visits(cohort, kept_views(cohort)).select(*VISIT_KEYS).distinct()

    clickstream = Clickstream.read(spark, location, settings, ["page_views", "visits"])
    return clickstream.per_user(get_visit_keys).select("visit_id")


def visits_with_views(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the timeline of visits that have a view and can therefore contribute to page values."""

    def build_timeline(cohort: Cohort) -> DataFrame:
        events_df = visit_events(cohort, with_requests=True)
        return cohort.layout.unfold(filter_visits_with_views(cohort, events_df))

    return (
        Clickstream.read(spark, location, settings)
        .per_user(build_timeline)
        .select(*TIMELINE_COLUMNS)
    )


def downstream_revenue(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each view in a visit with the visit's total click revenue at or after that view.

    The revenue is 0, not null, when no paid click follows.
    """
    attributed_df = Clickstream.read(spark, location, settings).per_user(credited_views)
    return attributed_df.select(
        "visit_id", "user_id", "event_time", *PAGE_KEYS, "downstream_revenue"
    )


def visit_page_values(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one value per visit and page, the grain from which all page statistics are computed.

    For this job and all downstream jobs, `location` may also be a store that maintains these values
    incrementally. No logs are read in that case, or if an earlier job cached the values in `stages`.
    """
    return StageChain(spark, location, settings).visit_values()
