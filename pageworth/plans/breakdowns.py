"""Page value breakdowns by time, page type and revenue source, plus sensitivity analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.operators.attribution import (
    credited_views,
    touch_credits,
    values_by_event,
    values_by_scenario,
    visit_values,
)
from pageworth.operators.cleaning import CPA_CLICK, CPC_CLICK, PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.cover import greedy_cover, page_covers
from pageworth.operators.lookups import look_up
from pageworth.operators.statistics import user_totals
from pageworth.operators.timeline import (
    PAGE_CHANGED,
    all_views,
    join_to_visits,
    partition_clicks,
    with_previous_page,
)
from pageworth.plans.stages import visit_page_values
from pageworth.runtime import materialize

# Round sums to this many decimals before ranking, so floating-point error never breaks a tie.
RANKING_DECIMALS = 6


def page_value_by_click_kind(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each page's value into cost-per-click (CPC) and cost-per-action (CPA) components.

    `cpc_value` and `cpa_value` sum to the page's value. The CPA rate is an estimate, and
    `cpa_share` is the fraction of the value that depends on it.
    """
    clickstream = Clickstream.read(spark, location, settings)
    values = values_by_event(clickstream, cpc_value=CPC_CLICK, cpa_value=CPA_CLICK)
    return values.withColumn(
        "cpa_share", F.expr("try_divide(cpa_value, cpc_value + cpa_value)")
    )


def page_value_rolling_week(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each page's value per visit day and over a trailing window of seven calendar days.

    `week_value` is the mean over the `week_n` visits in the window, which smooths day-of-week
    effects. Days with no visits to the page have no row.
    """
    daily = (
        visit_page_values(spark, location, settings)
        .groupBy(*PAGE_KEYS, "day")
        .agg(F.expr("count(*) AS n"), F.expr("sum(visit_value) AS total"))
    )
    week_window = (
        Window.partitionBy(*PAGE_KEYS).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "week_n": F.sum("n").over(week_window),
            "week_total": F.sum("total").over(week_window),
        }
    ).selectExpr(
        *PAGE_KEYS,
        "day",
        "n",
        "total / n AS mean_value",
        "week_n",
        "week_total / week_n AS week_value",
    )


def page_type_value_totals(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate value and traffic by page type and day, with subtotals. A null key means "all".

    A visit can include several page types and a user can be active on several days, so `visits`,
    `users` and `mean_value` are non-additive and cannot be rolled up from the detail rows.
    """

    def aggregate_per_user(cohort: Cohort) -> DataFrame:
        # Unlike cube, explode preserves the partitioning by user, so neither aggregation shuffles.
        return (
            credited_views(cohort)
            .withColumn("page_type", F.expr("explode(array(page_type, NULL))"))
            .groupBy("visit_id", "user_id", "day", "page_type")
            .agg(
                F.expr("count(*) AS views"),
                F.expr("avg(downstream_revenue) AS visit_value"),
            )
            .withColumn("day", F.expr("explode(array(day, NULL))"))
            .groupBy("user_id", "day", "page_type")
            .agg(
                F.expr("sum(views) AS views"),
                F.expr("count(*) AS visits"),
                F.expr("sum(visit_value) AS total"),
            )
        )

    totals = Clickstream.read(spark, location, settings).per_user(aggregate_per_user)
    return totals.groupBy("page_type", "day").agg(
        F.expr("sum(views) AS views"),
        F.expr("sum(visits) AS visits"),
        F.expr("count(*) AS users"),
        F.expr("sum(total) / sum(visits) AS mean_value"),
    )


def top_pages_per_type(
    spark: SparkSession, location: str, top: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the `top` pages of each type by total downstream revenue.

    Spark also applies the rank limit before the shuffle, so no single task has to process all pages
    of a type.
    """
    rank_window = Window.partitionBy("page_type").orderBy(
        F.round("total_value", RANKING_DECIMALS).desc(), "page_id"
    )
    return (
        visit_page_values(spark, location, settings)
        .groupBy(*PAGE_KEYS)
        .agg(F.expr("count(*) AS n"), F.expr("sum(visit_value) AS total_value"))
        .filter("total_value > 0")
        .withColumn("page_rank", F.row_number().over(rank_window))
        .filter(F.col("page_rank") <= top)
        .selectExpr(
            *PAGE_KEYS, "page_rank", "n", "total_value", "total_value / n AS mean_value"
        )
    )


def best_page_set(
    spark: SparkSession, location: str, top: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select up to `top` pages by greedy maximum coverage of downstream revenue.

    High-revenue pages often occur in the same visits, so each visit's clicks are counted only once.
    Each `step` adds the page with the largest marginal `gain`, until `top` pages are selected or no
    page adds revenue. `share` is the cumulative fraction of attributable revenue covered.
    """
    return greedy_cover(
        Clickstream.read(spark, location, settings).per_user(page_covers), top
    )


def top_user_influence(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each page's value with and without its highest-revenue user.

    `top_share` is that user's fraction of the page's total. Only pages with positive value and at
    least two users are included.
    """
    clickstream = Clickstream.read(spark, location, settings)
    users = materialize(
        clickstream.per_user(lambda cohort: user_totals(visit_values(cohort)))
    )
    top_user = f"min(struct(0 - round(total, {RANKING_DECIMALS}), user_id)).user_id AS top_user_id"
    pages = users.groupBy(*PAGE_KEYS).agg(
        F.expr("count(*) AS users"),
        F.expr("sum(total) / sum(visits) AS mean_value"),
        F.expr(top_user),
    )
    pages = materialize(pages.filter("users >= 2 AND mean_value > 0"))
    # Sum the other users directly: subtracting a dominant user risks catastrophic cancellation.
    others_filter = "FILTER (WHERE user_id != top_user_id)"
    return (
        look_up(users, pages, PAGE_KEYS)
        .groupBy(pages.columns)
        .agg(
            F.expr(
                "sum(total) FILTER (WHERE user_id = top_user_id) / sum(total) AS top_share"
            ),
            F.expr(
                f"sum(total) {others_filter} / sum(visits) {others_filter} AS value_without"
            ),
        )
    )


def attribution_models(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute additive revenue per page under first-touch, last-touch and linear attribution.

    Each model allocates a click's revenue once across the preceding views in its visit: all to the
    first view in `first_touch`, all to the latest in `last_touch`, and equally in `even_split`.
    """
    credits = Clickstream.read(spark, location, settings).per_user(touch_credits)
    return credits.groupBy(*PAGE_KEYS).agg(
        *(
            F.expr(f"sum(if(model = '{model}', credit, 0D)) AS {model}")
            for model in ("first_touch", "last_touch", "even_split")
        )
    )


def grace_sensitivity(
    spark: SparkSession,
    location: str,
    graces: Sequence[int] = (0, 30, 60, 120, 300),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare page values across grace periods for views logged before their visit starts.

    A view's revenue does not depend on the grace period, so the timeline is built once with the
    longest one and reused for every scenario.
    """
    weights = {
        grace: f"bigint(event_time + {grace} >= visit_start)" for grace in graces
    }
    clickstream = Clickstream.read(
        spark, location, replace(settings, view_grace_s=max(graces))
    )
    return values_by_scenario(clickstream, credited_views, "grace_s", weights).drop(
        "views"
    )


def reload_rule_effect(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare page values with reloads deduplicated per user, per visit, or not at all.

    The default rule, "per_user", also drops a visit's first view when the user returns to the page
    that they last viewed; "per_visit" and "none" show the impact of this.

    A rule only changes each view's weight, so all three share one timeline of all views.
    """
    weights = {
        "per_user": "bigint(new_to_user)",
        "per_visit": f"bigint({PAGE_CHANGED})",
        "none": "copies",
    }

    def build_views(cohort: Cohort) -> DataFrame:
        flagged = all_views(cohort).withColumn("new_to_user", F.expr(PAGE_CHANGED))
        credited = credited_views(
            cohort, join_to_visits(cohort, flagged, partition_clicks(cohort))
        )
        return with_previous_page(cohort, credited, within=["visit_id"])

    clickstream = Clickstream.read(spark, location, settings)
    return values_by_scenario(clickstream, build_views, "reload_rule", weights)
