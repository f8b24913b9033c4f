"""Sensitivity of page values to duplicate clicks, crawlers and outlier visits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.operators.attribution import credited_views, values_by_event
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.lookups import look_up
from pageworth.operators.quantiles import exact_quantiles
from pageworth.operators.sequences import agg_overall
from pageworth.operators.statistics import sample_sd
from pageworth.plans.stages import visit_page_values
from pageworth.runtime import materialize


def repeated_click_effect(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each page's value before and after deduplicating clicks.

    Clicks have no id, so the deduplication key is user, timestamp in seconds, event type and price.
    """
    clickstream = Clickstream.read(spark, location, settings)
    split_clicks_df = (
        clickstream.clicks.groupBy("event", "user_id", "event_time", "price")
        .count()
        .selectExpr(
            "user_id",
            "event_time",
            "stack(2, 'first', price, 'repeat', price * (count - 1)) AS (event, price)",
        )
        .filter("price != 0")
    )
    breakdown_df = values_by_event(
        replace(clickstream, clicks=split_clicks_df), once="first", again="repeat"
    )
    return breakdown_df.selectExpr(
        *PAGE_KEYS,
        "n",
        "once + again AS mean_value",
        "once AS value_without_repeats",
        "try_divide(again, once + again) AS repeat_share",
    )


def crawler_visit_effect(
    spark: SparkSession,
    location: str,
    max_views: int = 200,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each page's value with and without crawler visits (more than `max_views` views).

    Crawler visits rarely generate revenue, so they dilute the value of low-traffic pages.
    `value_without_crawlers` is null for a page viewed only by crawlers.
    """

    def compute_flagged_values(cohort: Cohort) -> DataFrame:
        visit_sequences = cohort.layout.sequences(["visit_id"], [], descending=True)
        views_df = visit_sequences.fold(
            credited_views(cohort), length=agg_overall(F.sum, "1L")
        )
        return views_df.groupBy("visit_id", "user_id", *PAGE_KEYS).agg(
            F.expr("avg(downstream_revenue) AS visit_value"),
            (F.max("length") > max_views).alias("crawled"),
        )

    values_df = Clickstream.read(spark, location, settings).per_user(
        compute_flagged_values
    )
    return values_df.groupBy(*PAGE_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(visit_value) AS mean_value"),
        F.expr("count_if(crawled) AS crawler_visits"),
        F.expr("avg(visit_value) FILTER (WHERE NOT crawled) AS value_without_crawlers"),
    )


def winsorized_page_values(
    spark: SparkSession,
    location: str,
    level: float = 0.99,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each page's winsorized mean value and standard deviation.

    Visit values are capped at the `level` quantile of their page type, so no visits are dropped.
    The mean is biased downward, but a single very large order no longer dominates it.
    """
    values_df = materialize(
        visit_page_values(spark, location, settings).select(*PAGE_KEYS, "visit_value")
    )
    caps_df = exact_quantiles(
        values_df, ["page_type"], "visit_value", {"ceiling": level}
    )
    capped_value = F.least("visit_value", "ceiling")
    return (
        look_up(
            values_df,
            materialize(caps_df.select("page_type", "ceiling")),
            ["page_type"],
        )
        .groupBy(*PAGE_KEYS, "ceiling")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(visit_value) AS mean_value"),
            F.avg(capped_value).alias("winsorized_value"),
            sample_sd(capped_value).alias("winsorized_sd"),
        )
    )
