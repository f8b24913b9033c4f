"""Attribution of click revenue to preceding page views in the same visit."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.layouts import TimeSlices
from pageworth.operators.sequences import agg_cumulative
from pageworth.operators.timeline import (
    IS_VIEW,
    join_to_visits,
    partition_clicks,
    visit_events,
)

# `visit_id` alone identifies a visit; including `user_id` lets Spark reuse the user partitioning.
VISIT_KEYS = ("visit_id", "user_id", "day")

VIEW_POSITION = f"if({IS_VIEW}, struct(event_time, page_type, page_id), NULL)"


def with_downstream_revenue(
    cohort: Cohort, timeline: DataFrame, **amount_exprs: str
) -> DataFrame:
    """For each view, sum each expression over the visit's clicks at or after that view.

    The sum is exactly 0 if no click follows, and null on click rows. Expressions may reference
    only click columns, so that the revenue of a time slice can be computed without its views.
    """
    clicks_df = None
    if isinstance(cohort.layout, TimeSlices):
        clicks_df = join_to_visits(cohort, partition_clicks(cohort), how="right")
    return _with_downstream_sums(cohort, timeline, amount_exprs, clicks_df)


def credited_views(cohort: Cohort, timeline: DataFrame | None = None) -> DataFrame:
    """Return the timeline's views with their `downstream_revenue`.

    Every earlier view gets full credit for a click, so the credits add up to more than the revenue.
    """
    if timeline is None:
        timeline = visit_events(cohort)
    return with_downstream_revenue(
        cohort, timeline, downstream_revenue="amount"
    ).filter(IS_VIEW)


def visit_values(cohort: Cohort, **more: Column) -> DataFrame:
    """Aggregate `views`, `visit_value` (mean revenue) and any extras in `more` by visit and page."""
    aggregates = {
        "views": F.count("*"),
        "visit_value": F.avg("downstream_revenue"),
        **more,
    }
    grouped = credited_views(cohort).groupBy("visit_id", *PAGE_KEYS, "user_id", "day")
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def values_by_event(clickstream: Clickstream, **events: str) -> DataFrame:
    """Compute each page's visit count `n` and its mean value per click type.

    `events` maps each output column name to the `event` whose clicks it includes.
    """
    amount_exprs = {
        name: f"if(event = '{event}', amount, NULL)" for name, event in events.items()
    }
    mean_aggs = [F.avg(name).alias(name) for name in events]

    def compute_visit_means(cohort: Cohort) -> DataFrame:
        views_df = with_downstream_revenue(
            cohort, visit_events(cohort), **amount_exprs
        ).filter(IS_VIEW)
        return views_df.groupBy("visit_id", "user_id", *PAGE_KEYS).agg(*mean_aggs)

    return (
        clickstream.per_user(compute_visit_means)
        .groupBy(*PAGE_KEYS)
        .agg(F.expr("count(*) AS n"), *mean_aggs)
    )


def values_by_scenario(
    clickstream: Clickstream,
    get_views: Callable[[Cohort], DataFrame],
    scenario_col: str,
    weights: Mapping[int | str, str],
) -> DataFrame:
    """Compute `views`, `n` and `mean_value` per page and scenario, labelled in `scenario_col`.

    `weights` maps each scenario to a SQL expression that weights the credited views returned by
    `get_views`. Scenarios are aggregated as columns and unpivoted only after the data has been
    reduced to one row per page.
    """
    visit_aggs, scenario_structs = [], []
    for i, (name, weight) in enumerate(weights.items()):
        weighted_mean = (
            f"try_divide(sum(nullif({weight}, 0) * downstream_revenue), sum({weight}))"
        )
        visit_aggs += [
            F.expr(f"sum({weight}) AS views{i}"),
            F.expr(f"{weighted_mean} AS value{i}"),
        ]
        page_aggs = [
            F.sum(f"views{i}").alias("views"),
            F.count(f"value{i}").alias("n"),
            F.avg(f"value{i}").alias("mean_value"),
        ]
        scenario_structs.append(F.struct(F.lit(name).alias(scenario_col), *page_aggs))

    def compute_visit_totals(cohort: Cohort) -> DataFrame:
        return (
            get_views(cohort)
            .groupBy("visit_id", "user_id", *PAGE_KEYS)
            .agg(*visit_aggs)
        )

    return (
        clickstream.per_user(compute_visit_totals)
        .groupBy(*PAGE_KEYS)
        .agg(F.array(*scenario_structs).alias("scenarios"))
        .select(*PAGE_KEYS, F.inline("scenarios"))
        .filter("n > 0")
        .select(scenario_col, *PAGE_KEYS, "views", "n", "mean_value")
    )


def with_earlier_views(cohort: Cohort, timeline: DataFrame) -> DataFrame:
    """Add running aggregates over the visit's views, up to and including each row's second.

    `earlier_views` is the view count. `first_view` and `last_view` are structs of time and page,
    or null if there are no views yet. Ties within a second are broken by page.
    """
    return cohort.layout.sequences(["visit_id"], []).fold(
        timeline,
        earlier_views=agg_cumulative(F.sum, f"if({IS_VIEW}, 1L, 0L)"),
        first_view=agg_cumulative(F.min, VIEW_POSITION),
        last_view=agg_cumulative(F.max, VIEW_POSITION),
    )


def touch_credits(cohort: Cohort) -> DataFrame:
    """Rows of `page_type, page_id, model, credit` under three models that conserve revenue.

    A click goes to the `first_touch` or `last_touch` among the earlier views of its visit, or in
    an `even_split` to all of them. The split never pairs clicks with views: each click is divided
    once, and each view sums the shares that follow it.
    """
    timeline = with_earlier_views(cohort, visit_events(cohort))
    timeline = _with_downstream_sums(
        cohort, timeline, {"shares": "try_divide(amount, earlier_views)"}
    )
    credits_df = timeline.selectExpr("""stack(
            3,
            first_view.page_type, first_view.page_id, 'first_touch', amount,
            last_view.page_type, last_view.page_id, 'last_touch', amount,
            page_type, page_id, 'even_split', shares
        ) AS (page_type, page_id, model, credit)""")
    return credits_df.filter("page_type IS NOT NULL AND credit IS NOT NULL")


def _with_downstream_sums(
    cohort: Cohort,
    timeline: DataFrame,
    amount_exprs: dict[str, str],
    clicks_df: DataFrame | None = None,
) -> DataFrame:
    # In descending order, clicks sort before views in the same second, as views have a null amount.
    # Sorting clicks by amount also makes the summation order deterministic.
    descending_sequences = cohort.layout.sequences(
        ["visit_id"], ["amount"], descending=True
    )
    running_sums = {
        name: agg_cumulative(F.sum, expr) for name, expr in amount_exprs.items()
    }
    view_sums = {
        name: F.expr(f"if({IS_VIEW}, coalesce({name}, 0D), NULL)")
        for name in amount_exprs
    }
    return descending_sequences.fold(timeline, clicks_df, **running_sums).withColumns(
        view_sums
    )
