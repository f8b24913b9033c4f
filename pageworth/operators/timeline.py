"""Build per-visit event timelines from a cohort's views and clicks.

Rows are partitioned according to the cohort's layout, so each represents `copies` raw log rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.functions.times import add_seconds
from pageworth.operators.cleaning import PAGE_KEYS, VIEW
from pageworth.operators.clickstream import Cohort
from pageworth.operators.hot_users import with_page_parts
from pageworth.operators.sequences import agg_overall
from pageworth.runtime import union_all

IS_VIEW = f"event = '{VIEW}'"
PAGE_CHANGED = "NOT (page_type <=> prev_page_type AND page_id <=> prev_page_id)"

TIMELINE_COLUMNS = (
    "visit_id",
    "visit_start",
    "visit_duration",
    "user_id",
    "event",
    "event_time",
    "price",
    "request",
    *PAGE_KEYS,
)


def with_previous_page(
    cohort: Cohort,
    views: DataFrame,
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `prev_page_type` and `prev_page_id` from the previous view, per user and `within`.

    Views in the same second are ordered by page and then by `ties`, so the result is deterministic.
    """
    return cohort.layout.sequences(within, [*PAGE_KEYS, *ties]).previous(
        views, prev_page_type="page_type", prev_page_id="page_id"
    )


def build_view_events(
    cohort: Cohort, extra_cols: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Return every view with its request, `extra_cols` and previous page per user and `within`.

    Views with different requests cannot be merged here, so high-volume seconds are also split by
    request. This avoids skew when a crawler requests one page with many distinct query strings.
    """
    layout = with_page_parts(
        cohort.layout, cohort.views, cohort.settings, (*PAGE_KEYS, "request")
    )
    cohort = replace(cohort, layout=layout)
    detail_cols = ["request", *extra_cols]
    views = cohort.views.select(
        "user_id", "event_time", *PAGE_KEYS, *detail_cols, *within
    )
    partitioned_views = cohort.layout.place(views)
    # Among a row's duplicates, all but the first have their own page as the previous page.
    first_and_duplicates = F.expr("""array(
            struct(1L AS copies, prev_page_type, prev_page_id),
            struct(copies - 1 AS copies, page_type AS prev_page_type, page_id AS prev_page_id)
        )""")
    views = with_previous_page(
        cohort, partitioned_views, within, ties=detail_cols
    ).select(*partitioned_views.drop("copies").columns, F.inline(first_and_duplicates))
    return cohort.layout.unfold(views.filter("copies > 0"))


def all_views(cohort: Cohort, with_requests: bool = False) -> DataFrame:
    """Return every view with the user's previous page. Filter on `PAGE_CHANGED` to drop reloads.

    `request` is by far the widest column, so it is only shuffled if `with_requests` is set.
    """
    merge_aggs = {"request": F.min} if with_requests else {}
    views = cohort.views.select("user_id", "event_time", *PAGE_KEYS, *merge_aggs)
    views = with_previous_page(
        cohort, cohort.layout.place(views, **merge_aggs), ties=list(merge_aggs)
    )
    return views.selectExpr("*", f"'{VIEW}' AS event", "0D AS price")


def kept_views(cohort: Cohort, with_requests: bool = False) -> DataFrame:
    """Deduplicate a user's consecutive views of a page, keeping the first: A A B A gives A B A.

    Deduplication has no time limit and ignores visit boundaries.
    """
    return (
        all_views(cohort, with_requests)
        .filter(PAGE_CHANGED)
        .withColumn("copies", F.expr("1L"))
    )


def partition_clicks(cohort: Cohort) -> DataFrame:
    """Partition clicks by the cohort's layout and add `amount`, the total price of all `copies`."""
    return cohort.layout.place(cohort.clicks).withColumn(
        "amount", F.expr("price * copies")
    )


def join_to_visits(cohort: Cohort, *events: DataFrame, how: str = "inner") -> DataFrame:
    """Match views and clicks to all of the user's visits that contain them, in one range join.

    A visit covers the half-open interval `[visit_start, visit_end)`. For views, the interval
    starts `view_grace_s` earlier.
    """
    grace_start = add_seconds(
        F.col("visit_start"), F.lit(-cohort.settings.view_grace_s)
    )
    no_early_click = F.expr(f"{IS_VIEW} OR event_time >= visit_start")
    return cohort.layout.join_intervals(
        union_all(*events),
        cohort.visits,
        grace_start,
        F.col("visit_end"),
        no_early_click,
        how,
    )


def visit_events(
    cohort: Cohort, with_requests: bool = False, how: str = "inner"
) -> DataFrame:
    """Build the timeline by joining clicks and deduplicated views to their visits."""
    views = kept_views(cohort, with_requests)
    return join_to_visits(cohort, views, partition_clicks(cohort), how=how)


def filter_visits_with_views(cohort: Cohort, timeline: DataFrame) -> DataFrame:
    """Filter `timeline` to the visits that have at least one view."""
    visit_sequences = cohort.layout.sequences(["visit_id"], [])
    return (
        visit_sequences.fold(timeline, viewed=agg_overall(F.max, IS_VIEW))
        .filter("viewed")
        .drop("viewed")
    )


def page_timeline(
    cohort: Cohort, page_id: str, with_requests: bool = False
) -> DataFrame:
    """Return the deduplicated views of `page_id` (any page type) and all clicks in their visits."""
    views = kept_views(cohort, with_requests).filter(F.col("page_id") == str(page_id))
    return filter_visits_with_views(
        cohort, join_to_visits(cohort, views, partition_clicks(cohort))
    )
