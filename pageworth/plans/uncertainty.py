"""Uncertainty estimates for page values: confidence intervals, significance tests and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, REPORT_DEFAULTS, Settings
from pageworth.operators import bootstrap, significance
from pageworth.operators.attribution import credited_views, visit_values
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.lookups import broadcast_if_small
from pageworth.operators.quantiles import exact_quantiles, with_rank
from pageworth.operators.statistics import (
    sample_sd,
    shrink_means,
    user_totals,
    value_stats,
    filter_supported_pages,
)
from pageworth.plans.reports import page_stats, reported_pages
from pageworth.plans.stages import visit_page_values
from pageworth.runtime import materialize, output_folder, union_all
from pageworth.sources.sinks import write_csv


def page_precision_screen(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the precision test for every page in the raw logs.

    A page is `reliable` if the relative error of its mean is unlikely to reach `percent`. A page
    with a single visit has a null `p_value` and fails the test.

    Passing pages are also written to `output/reliable_pages` as CSV.
    """
    output_path = output_folder(spark, output, "reliable_pages")
    stats = page_stats(spark, location, settings)
    tested = significance.with_precision_test(stats, settings.precision)
    results = materialize(
        tested.select(*PAGE_KEYS, "mean_value", "n", "sd", "p_value", "reliable")
    )
    write_csv(results.filter("reliable"), output_path)
    return results


def page_t_intervals(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute Student's t intervals for all pages with two or more visits, including the long tail.

    The interval is `mean_value` +/- `half_width`. `relative_half_width` is the half-width as a
    fraction of the mean.
    """
    stats = page_stats(spark, location, settings).filter("n >= 2")
    return significance.with_t_interval(stats, settings.resampling.alpha).select(
        *PAGE_KEYS, "n", "mean_value", "t_critical", "half_width", "relative_half_width"
    )


def visits_needed(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the required sample size for each page with revenue that fails the precision test.

    This indicates how much longer the period would need to be, assuming the page's mean and
    standard deviation stay constant.
    """
    required_n = significance.sample_size_needed(
        F.col("mean_value"), F.col("sd"), settings.precision
    )
    return (
        page_stats(spark, location, settings)
        .filter("mean_value > 0 AND sd > 0")
        .select(*PAGE_KEYS, "n", "mean_value", "sd", required_n.alias("visits_needed"))
        .filter("visits_needed > n")
    )


def support_calibration(
    spark: SparkSession,
    location: str,
    sample_sizes: Sequence[int] = (10, 30, 100, 300, 1000, 3000),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure the calibration of confidence intervals and the precision test by sample size.

    Visit values are zero-inflated and heavy-tailed, so Student's t holds only for large samples.
    Each reported page is treated as the population, and `replicates` trials are sampled from it at
    every `sample_size`. `min_visits` is sufficient when `coverage` is close to 1 - `alpha` and
    `false_pass_share`, the fraction of trials that pass with an inaccurate mean, is small.
    """
    values, pages = reported_pages(spark, location, settings)
    trials = bootstrap.trial_stats(
        values,
        PAGE_KEYS,
        "visit_id",
        "visit_value",
        pages,
        sample_sizes,
        settings.resampling,
    )
    joined = trials.join(
        broadcast_if_small(pages.select(*PAGE_KEYS, "n", "mean_value")), list(PAGE_KEYS)
    )
    return significance.calibration(
        joined, [*PAGE_KEYS, "sample_size", "n", "mean_value"], settings
    )


def page_value_change(
    spark: SparkSession,
    location: str,
    first_day_after: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test whether each page's value changed at a cutoff date, by default the period's midpoint.

    Welch's t-test compares visits before the cutoff with visits on or after it, for pages with at
    least two visits in each group. A small `p_value` is evidence of a real change.
    """
    is_after = F.col("day") >= F.lit(first_day_after or settings.period.second_half)
    agg_exprs = []
    for suffix, condition in {"before": ~is_after, "after": is_after}.items():
        value = F.when(condition, F.col("visit_value"))
        agg_exprs += [
            F.count(value).alias(f"n_{suffix}"),
            F.avg(value).alias(f"mean_{suffix}"),
            sample_sd(value).alias(f"sd_{suffix}"),
        ]
    stats = (
        visit_page_values(spark, location, settings).groupBy(*PAGE_KEYS).agg(*agg_exprs)
    )
    eligible_pages = stats.filter("n_before >= 2 AND n_after >= 2")
    return significance.with_welch_test(eligible_pages, "before", "after").select(
        *PAGE_KEYS, "n_before", "n_after", "mean_before", "mean_after", "p_value"
    )


def page_value_percentiles(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact median and lower and upper percentiles of each page's visit values.

    These describe a typical visit, whereas the mean is dominated by a few large values. A fraction
    `alpha` of the visits falls outside the range from `low_value` to `high_value`.
    """
    tail_prob = settings.resampling.alpha / 2
    quantiles = {
        "low_value": tail_prob,
        "median_value": 0.5,
        "high_value": 1 - tail_prob,
    }
    values = materialize(
        visit_page_values(spark, location, settings).select(*PAGE_KEYS, "visit_value")
    )
    return exact_quantiles(values, PAGE_KEYS, "visit_value", quantiles).drop("mean")


def shrunk_page_values(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shrink each page's mean toward its page type's mean to stabilize low-traffic estimates.

    `shrunk_value` is a weighted average that gives `weight` to the page's own mean and the rest to
    `prior_value`, the page type's mean. The weight is estimated from the data and grows with `n`.
    """
    stats = materialize(page_stats(spark, location, settings))
    return shrink_means(stats).select(
        *PAGE_KEYS, "n", "mean_value", "prior_value", "weight", "shrunk_value"
    )


def page_value_backtest(
    spark: SparkSession,
    location: str,
    first_day_after: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the page mean, shrunk mean and page type mean as predictors of later visit values.

    Estimates are fitted on visits before a cutoff date, by default the period's midpoint. Their
    RMSE on the same pages' holdout visits is reported by page type and by `support`, the page's
    training visit count rounded down to a power of ten.
    """
    is_after = F.col("day") >= F.lit(first_day_after or settings.period.second_half)
    values = visit_page_values(spark, location, settings).withColumn(
        "is_after", is_after
    )
    split_stats = materialize(value_stats(values, [*PAGE_KEYS, "is_after"]))
    holdout_stats = split_stats.filter("is_after").selectExpr(
        *PAGE_KEYS,
        "n AS visits",
        "mean_value AS outcome",
        "coalesce((n - 1) * sd * sd, 0) AS scatter",
    )

    def rmse(estimate_col: str) -> Column:
        return F.expr(
            f"sqrt(sum(scatter + visits * pow(outcome - {estimate_col}, 2)) / sum(visits))"
        )

    return (
        shrink_means(split_stats.filter("NOT is_after"))
        .join(holdout_stats, list(PAGE_KEYS))
        .groupBy("page_type", F.expr("bigint(pow(10, floor(log10(n)))) AS support"))
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("sum(visits) AS later_visits"),
            rmse("mean_value").alias("own_error"),
            rmse("shrunk_value").alias("shrunk_error"),
            rmse("prior_value").alias("type_error"),
        )
    )


def resample_visit_values(
    spark: SparkSession, location: str, settings: Settings = REPORT_DEFAULTS
) -> DataFrame:
    """Draw one reproducible sample, with replacement, from each page's visit values.

    Useful for analyzing statistics other than the mean. Each page gets one numbered `draw` per
    visit, capped at `max_draws`.
    """
    values = visit_page_values(spark, location, settings).select(
        *PAGE_KEYS, "visit_id", "visit_value"
    )
    return bootstrap.resample(
        materialize(values), PAGE_KEYS, "visit_id", settings.resampling
    )


def replicate_means(
    spark: SparkSession, location: str, settings: Settings = REPORT_DEFAULTS
) -> DataFrame:
    """Return the full bootstrap distribution underlying each confidence interval in the report.

    The result has one row per reported page and `replicate`, so other confidence levels and page
    comparisons can be derived without resampling again.
    """
    values, pages = reported_pages(spark, location, settings)
    return bootstrap.replicate_means(
        values, PAGE_KEYS, "visit_id", "visit_value", settings.resampling, sizes=pages
    )


def page_rank_intervals(
    spark: SparkSession, location: str, top: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a bootstrap confidence interval for each reported page's rank by value.

    Pages are ranked within each replicate. `best_rank` and `worst_rank` bound the percentile
    interval, and `top_chance` is the fraction of replicates in which the rank is at most `top`.
    Pages are resampled at full sample size, and independently even though they may share visits.
    """
    values, pages = reported_pages(spark, location, settings)
    resampling = replace(settings.resampling, max_draws=None)
    replicates = bootstrap.replicate_means(
        values, PAGE_KEYS, "visit_id", "visit_value", resampling, sizes=pages
    )
    observed = pages.selectExpr(
        *PAGE_KEYS, "0 AS replicate", "mean_value AS replicate_mean"
    )
    means = materialize(union_all(observed, replicates.drop("sample_size")))
    tail_prob = settings.resampling.alpha / 2
    bounds_expr = f"percentile(rank, array({tail_prob!r}D, {1 - tail_prob!r}D)) FILTER (WHERE replicate > 0)"
    return (
        with_rank(means, ["replicate"], "replicate_mean")
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("min_by(replicate_mean, replicate) AS mean_value"),
            F.expr("min_by(rank, replicate) AS page_rank"),
            F.expr(f"floor({bounds_expr}[0]) AS best_rank"),
            F.expr(f"ceil({bounds_expr}[1]) AS worst_rank"),
            F.expr(
                f"avg(int(rank <= {top:d})) FILTER (WHERE replicate > 0) AS top_chance"
            ),
        )
    )


def page_type_bootstrap(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bootstrap confidence intervals per page type, with no cap on the sample size.

    The sampling unit is a visit's mean downstream revenue across its views of that page type.
    """

    def aggregate_by_page_type(cohort: Cohort) -> DataFrame:
        grouped_views = credited_views(cohort).groupBy(
            "visit_id", "user_id", "page_type"
        )
        return grouped_views.agg(F.expr("avg(downstream_revenue) AS visit_value")).drop(
            "user_id"
        )

    keys = ["page_type"]
    resampling = replace(settings.resampling, max_draws=None)
    values = materialize(
        Clickstream.read(spark, location, settings).per_user(aggregate_by_page_type)
    )
    type_stats = materialize(
        values.groupBy(keys).agg(
            F.expr("count(*) AS units"), F.expr("avg(visit_value) mean_value")
        )
    )
    replicates = bootstrap.replicate_means(
        values, keys, "visit_id", "visit_value", resampling, sizes=type_stats
    )
    return type_stats.join(
        bootstrap.percentile_interval(replicates, keys, resampling), keys
    ).selectExpr("page_type", "units AS n", "mean_value", *bootstrap.INTERVAL)


def user_bootstrap_intervals(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute confidence intervals for the reported pages with a user-level cluster bootstrap.

    Users are resampled because visits by the same user are correlated. An interval much wider than
    the report's indicates that a few of the page's `users` dominate its value.
    """
    clickstream = Clickstream.read(spark, location, settings)
    user_stats = materialize(
        clickstream.per_user(lambda cohort: user_totals(visit_values(cohort)))
    )
    stats = user_stats.groupBy(*PAGE_KEYS).agg(
        F.expr("sum(visits) AS n"),
        F.expr("count(*) AS units"),
        F.expr("sum(total) / sum(visits) AS mean_value"),
    )
    pages = materialize(filter_supported_pages(stats, settings))
    resampling = replace(settings.resampling, max_draws=None)
    replicates = bootstrap.replicate_means(
        user_stats,
        PAGE_KEYS,
        "user_id",
        "total",
        resampling,
        sizes=pages,
        weight="visits",
    )
    intervals = bootstrap.percentile_interval(replicates, PAGE_KEYS, resampling)
    return pages.join(intervals, list(PAGE_KEYS)).selectExpr(
        *PAGE_KEYS, "n", "units AS users", "mean_value", *bootstrap.INTERVAL
    )
