"""User journey analysis: landing pages, navigation paths, return visits, time to click and funnels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.incremental.chain import StageChain
from pageworth.operators.attribution import visit_values, with_earlier_views
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.lookups import look_up
from pageworth.operators.paths import transitions
from pageworth.operators.quantiles import exact_quantiles
from pageworth.operators.routes import mine_frequent_routes, numbered_views
from pageworth.operators.timeline import IS_VIEW, visit_events
from pageworth.operators.visits import post_visit_outcomes, funnel_stages
from pageworth.runtime import run_concurrently, materialize, materialize_result


def visit_summary(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per visit with its activity, revenue and landing page, including empty visits.

    `revenue` includes clicks before the first view, which are not attributed to any page.
    `landing_type` and `landing_id` are null for a visit without views.
    """
    return StageChain(spark, location, settings).visit_summaries().drop("visit_start")


def landing_page_values(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean revenue per visit by landing page, to guide traffic acquisition spend.

    Each visit counts toward one page only. `bounces` counts visits with a single view and no clicks.
    """
    return (
        visit_summary(spark, location, settings)
        .filter("views > 0")
        .groupBy(F.expr("landing_type AS page_type"), F.expr("landing_id AS page_id"))
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count_if(views = 1 AND cpc_count + cpa_count = 0) AS bounces"),
            F.expr("count_if(revenue > 0) AS earning_visits"),
            F.expr("avg(revenue) AS mean_revenue"),
        )
    )


def page_transitions(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the graph of page transitions within visits, with each transition's downstream revenue.

    `share` is the probability that a view of the source page is followed by the target page. One
    minus the sum of a page's shares is its exit probability.
    """
    return transitions(Clickstream.read(spark, location, settings))


def frequent_page_paths(
    spark: SparkSession,
    location: str,
    min_length: int = 3,
    min_path_visits: int = 3,
    one_visit_in: int = 10_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mine frequent navigation paths of at least `min_length` views, with their downstream revenue.

    A `path` is a sequence of consecutive views, formatted as `3:12#2:12#1:007`. The minimum support
    is the larger of `min_path_visits` and the number of visits with a view divided by `one_visit_in`.
    `mean_downstream` is the mean revenue from the view that first completes the path in each visit.
    """

    def mine_paths() -> DataFrame:
        views = materialize(
            Clickstream.read(spark, location, settings).per_user(numbered_views)
        )
        scaled_min_support = math.ceil(
            views.filter("position = 0").count() / one_visit_in
        )
        routes = mine_frequent_routes(views, max(min_path_visits, scaled_min_support))
        return routes.filter(F.col("length") >= min_length)

    return materialize_result(spark, mine_paths)


def return_visit_values(
    spark: SparkSession,
    location: str,
    horizon_s: int = 7 * 86_400,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each page's return rate and post-visit revenue, which the report does not attribute.

    Of a page's `n` visits, `followed` counts those with a full follow-up window of `horizon_s`
    seconds inside the period. Over those visits, `return_share` is the fraction where the user starts
    another visit within the window, `later_value` is the user's mean revenue in the window, and
    `same_visit_value` is the standard page value.
    """
    clickstream = Clickstream.read(spark, location, settings)
    cutoff_day = settings.period.last_visit_day - timedelta(
        days=math.ceil(horizon_s / 86_400)
    )
    cutoff_filter = f"FILTER (WHERE day <= DATE '{cutoff_day}')"

    def aggregate_by_page() -> DataFrame:
        values, outcomes = run_concurrently(
            spark,
            lambda: materialize(visit_values(clickstream).drop("user_id", "views")),
            lambda: materialize(post_visit_outcomes(clickstream, horizon_s)),
        )
        visits_by_page = look_up(values, outcomes, ["visit_id"]).groupBy(*PAGE_KEYS)
        return visits_by_page.agg(
            F.expr("count(*) AS n"),
            F.expr(f"count(*) {cutoff_filter} AS followed"),
            F.expr(f"avg(int(returns > 0)) {cutoff_filter} AS return_share"),
            F.expr(f"avg(visit_value) {cutoff_filter} AS same_visit_value"),
            F.expr(f"avg(later_revenue) {cutoff_filter} AS later_value"),
        )

    return materialize_result(spark, aggregate_by_page)


def time_to_click(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the delay between each click and its latest preceding view, by page and click type.

    Delays are in seconds, and their quantiles are exact. Clicks with no earlier view in the same
    visit are excluded.
    """

    def compute_delays(cohort: Cohort) -> DataFrame:
        timeline = with_earlier_views(cohort, visit_events(cohort))
        return timeline.filter(f"NOT {IS_VIEW} AND last_view IS NOT NULL").selectExpr(
            "last_view.page_type",
            "event",
            "event_time - last_view.event_time AS delay",
            "copies",
        )

    clicks = materialize(
        Clickstream.read(spark, location, settings).per_user(compute_delays)
    )
    quantiles = {"median_s": 0.5, "p90_s": 0.9}
    summary = exact_quantiles(
        clicks, ["page_type", "event"], "delay", quantiles, frequency="copies"
    )
    return summary.withColumnsRenamed({"n": "click_count", "mean": "mean_s"})


def visit_funnel(
    spark: SparkSession,
    location: str,
    browse_types: Sequence[int] = (2, 3),
    consider_types: Sequence[int] = (1, 4),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the daily conversion funnel from category page to product or offer page to paid click.

    `viewed`, `browsed`, `considered`, `clicked` and `carted` count the visits that reach each stage
    in that order. Other events may occur between stages.
    """
    visits = Clickstream.read(spark, location, settings).per_user(
        lambda cohort: funnel_stages(cohort, browse_types, consider_types)
    )
    stages = ("viewed", "browsed", "considered", "clicked", "carted")
    return visits.groupBy("day").agg(
        *(F.count_if(stage).alias(stage) for stage in stages)
    )
