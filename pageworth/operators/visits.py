"""Visit-level aggregates: activity summaries, funnel stages and post-visit outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.functions.times import add_seconds
from pageworth.operators.attribution import VISIT_KEYS
from pageworth.operators.cleaning import CPA_CLICK, CPC_CLICK, PAGE_KEYS
from pageworth.operators.clickstream import Cohort
from pageworth.operators.sequences import agg_cumulative
from pageworth.operators.timeline import IS_VIEW, visit_events
from pageworth.runtime import union_all


def click_totals() -> list[Column]:
    """Return `cpc_count`, `cpa_count` and `revenue` aggregates, each 0 if there are no clicks.

    Expects rows partitioned by the cohort's layout, which provides the `copies` column.
    """
    return [
        F.expr(f"sum(if(event = '{CPC_CLICK}', copies, 0)) AS cpc_count"),
        F.expr(f"sum(if(event = '{CPA_CLICK}', copies, 0)) AS cpa_count"),
        F.expr("coalesce(sum(amount), 0D) AS revenue"),
    ]


def summarize_visits(cohort: Cohort) -> DataFrame:
    """Return each cohort visit with its views, distinct pages, clicks, revenue and landing page."""
    visit_keys = [*VISIT_KEYS, "visit_start"]
    page_totals = (
        visit_events(cohort, how="right")
        .groupBy(*visit_keys, *PAGE_KEYS)
        .agg(
            F.expr(f"count_if({IS_VIEW}) AS views"),
            F.expr("min(event_time) AS event_time"),
            *click_totals(),
        )
    )
    landing_sql = "min(if(views > 0, struct(event_time, page_type, page_id), NULL))"
    return page_totals.groupBy(*visit_keys).agg(
        F.expr("sum(views) AS views"),
        F.expr("count(page_type) AS distinct_pages"),
        F.expr("sum(cpc_count) AS cpc_count"),
        F.expr("sum(cpa_count) AS cpa_count"),
        F.expr("sum(revenue) AS revenue"),
        F.expr(f"{landing_sql}.page_type AS landing_type"),
        F.expr(f"{landing_sql}.page_id AS landing_id"),
    )


def funnel_stages(
    cohort: Cohort, browse_types: Sequence[int], consider_types: Sequence[int]
) -> DataFrame:
    """Flag the funnel stages reached in order by each visit that has at least one view.

    The stages are `browsed` (viewed a page in `browse_types`), then `considered` (viewed a page in
    `consider_types`), then `clicked`, and `carted` if such a click was an add-to-cart. Events in
    the same second count as being in order.
    """
    visit_sequences = cohort.layout.sequences(["visit_id"], [])
    page_type = F.coalesce("page_type", F.lit(-1))
    events = visit_sequences.fold(
        visit_events(cohort),
        browsed=agg_cumulative(F.max, page_type.isin(*browse_types)),
    )
    is_consideration = F.col("browsed") & page_type.isin(*consider_types)
    events = visit_sequences.fold(
        events, considered=agg_cumulative(F.max, is_consideration)
    )
    return (
        events.groupBy(*VISIT_KEYS)
        .agg(
            F.expr(f"any({IS_VIEW}) AS viewed"),
            F.expr("any(browsed) AS browsed"),
            F.expr("any(considered) AS considered"),
            F.expr(f"any(considered AND NOT {IS_VIEW}) AS clicked"),
            F.expr(f"any(considered AND event = '{CPA_CLICK}') AS carted"),
        )
        .filter("viewed")
    )


def post_visit_outcomes(cohort: Cohort, horizon_s: int) -> DataFrame:
    """Compute the user's `returns` and `later_revenue` within `horizon_s` of each visit's end.

    Time is bucketed into blocks of `horizon_s`, so each horizon spans a suffix of one block and a
    prefix of the next. Two running sums cover these, which avoids joining visits to clicks. It also
    avoids subtracting sums, where one huge price could cause catastrophic cancellation.
    """
    if horizon_s < 1:
        raise ValueError(f"horizon_s must be at least 1, not {horizon_s}")
    ended_visits = cohort.visits.filter("visit_end IS NOT NULL")
    horizon_end = add_seconds(F.col("visit_end"), F.lit(horizon_s - 1))
    own_start = (
        F.col("visit_start").between(F.col("visit_end"), horizon_end).cast("long")
    )
    events = union_all(
        cohort.clicks.select("user_id", "event_time", "price"),
        cohort.visits.selectExpr("user_id", "visit_start AS event_time", "1 AS starts"),
        ended_visits.select(
            "user_id",
            "visit_id",
            F.col("visit_end").alias("event_time"),
            own_start.alias("own_start"),
        ),
        ended_visits.filter(f"pmod(visit_end, {horizon_s:d}) > 0").select(
            "user_id", "visit_id", horizon_end.alias("event_time")
        ),
    )
    block = F.expr(
        f"event_time DIV {horizon_s:d} - int(event_time % {horizon_s:d} < 0)"
    )
    timeline = cohort.layout.place(
        events.filter("event_time IS NOT NULL").withColumn("block", block)
    )
    for side, descending in (("before", False), ("after", True)):
        running_sums = {
            f"{name}_{side}": agg_cumulative(F.sum, f"{name} * copies")
            for name in ("price", "starts")
        }
        timeline = cohort.layout.sequences(["block"], [], descending).fold(
            timeline, **running_sums
        )

    # A horizon's start row (the only one with `own_start`) sums forward; its end row sums backward.
    returns_sql = "nvl2(own_start, starts_after - own_start, starts_before)"
    revenue_sql = "nvl2(own_start, price_after, price_before)"
    return (
        timeline.filter("visit_id IS NOT NULL")
        .groupBy("user_id", "visit_id")
        .agg(
            F.expr(f"coalesce(sum({returns_sql}), 0) AS returns"),
            F.expr(f"coalesce(sum({revenue_sql}), 0D) AS later_revenue"),
        )
        .drop("user_id")
    )
