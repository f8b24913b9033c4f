"""Low-cost approximations for exploring a long period."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.operators.attribution import visit_values
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream
from pageworth.operators.statistics import value_stats
from pageworth.plans.stages import classified_views, visit_page_values
from pageworth.runtime import materialize
from pageworth.sources.logs import read_logs, user_column

# 2 ** 14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and exact.
AUDIENCE_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000
MIN_TRACKED_PAGES = 10_000
SKETCHES_PER_MERGE = 1024


def sampled_page_values(
    spark: SparkSession, location: str, one_in: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate page values from a deterministic sample of users, consistent across all four logs.

    Sampled users retain their full history, so the value of each sampled visit is exact.
    """
    sampled_logs = {
        log: df.filter(F.crc32(F.col(user_column(log)).cast("binary")) % one_in == 0)
        for log, df in read_logs(spark, location, settings=settings).items()
    }
    clickstream = Clickstream.from_logs(sampled_logs, settings, location=location)
    stats_df = value_stats(clickstream.per_user(visit_values))
    return stats_df.select(
        *PAGE_KEYS, "mean_value", "n", "sd", (F.col("n") * one_in).alias("estimated_n")
    )


def approx_page_audience(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each page's views and estimate its distinct users with HyperLogLog.

    Many views from few `users` indicate weak support. `views` is exact and includes reloads;
    `users` is typically accurate to within 1%.
    """
    approx_users = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS)
    )
    views_by_page = classified_views(spark, location, settings).groupBy(*PAGE_KEYS)
    return views_by_page.agg(
        F.count("*").alias("views"), F.least(approx_users, F.count("*")).alias("users")
    )


def approx_value_quantiles(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive visit values per page type using a sketch.

    `n` is exact. Each quantile has a relative rank error of at most 1/10,000.
    """
    quantiles = F.percentile_approx("visit_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        visit_page_values(spark, location, settings)
        .filter("visit_value > 0")
        .groupBy("page_type")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .selectExpr("page_type", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_frequent_pages(
    spark: SparkSession,
    location: str,
    min_share: float = 0.001,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the pages with at least `min_share` of all views, without counting the long tail.

    Each task builds a frequent-items sketch in a single pass. Sketches are merged in groups of
    bounded size and the results aggregated by page, so the tail is never shuffled. `total_views` is
    exact. The error in `views` is less than `min_share * total_views / 2`, so pages just below the
    threshold may also be returned.
    """
    max_tracked = max(math.ceil(20 / min_share), MIN_TRACKED_PAGES)
    top_k_expr = f"approx_top_k(concat_ws(':', page_type, page_id), {max_tracked}, {max_tracked}) AS leaders"
    top_k_df = materialize(
        classified_views(spark, location, settings)
        .withColumn("merge", F.expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}"))
        .groupBy("merge")
        .agg(F.expr(top_k_expr), F.expr("count(*) AS covered"))
    )
    total_views = top_k_df.agg(F.sum("covered")).first()[0] or 0
    # A sketch can omit a page that accounts for up to 6 / max_tracked of the views it covers.
    max_missed_views = 6 / max_tracked * (total_views - F.col("covered"))
    return (
        top_k_df.select("covered", F.inline("leaders"))
        .groupBy(F.split("item", ":", 2).alias("page"))
        .agg(F.sum("count").alias("views"), F.sum("covered").alias("covered"))
        .filter((F.col("views") + max_missed_views) / max(total_views, 1) >= min_share)
        .selectExpr(
            "int(page[0]) page_type",
            "page[1] page_id",
            "views",
            f"{total_views}L total_views",
        )
    )
