"""Per-page summary statistics of visit values, and estimates derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.operators.attribution import visit_values
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Cohort
from pageworth.operators.lookups import look_up
from pageworth.operators.quantiles import value_band
from pageworth.operators.sequences import Sequences, agg_cumulative

# Standard deviations below this threshold are treated as floating-point error in constant data.
SD_NOISE = 1e-9


def zero_if_noise(sd: Column) -> Column:
    return F.when(sd < SD_NOISE, 0.0).otherwise(sd)


def sample_sd(value: Column | str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for constant values."""
    return zero_if_noise(F.stddev_samp(value))


def value_stats(
    df: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    value_col: str = "visit_value",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute unweighted `mean_value`, `n`, `n_positive`, `sd` and any `extra_aggs` per group."""
    return df.groupBy(*keys).agg(
        F.avg(value_col).alias("mean_value"),
        F.expr("count(*) AS n"),
        F.count_if(F.col(value_col) > 0).alias("n_positive"),
        sample_sd(value_col).alias("sd"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def stats_with_times(cohort: Cohort) -> DataFrame:
    """Compute `value_stats` per page, with `first_time` and `last_time` of the underlying views."""
    values = visit_values(
        cohort, first_time=F.min("event_time"), last_time=F.max("event_time")
    )
    return value_stats(
        values, first_time=F.min("first_time"), last_time=F.max("last_time")
    )


def pool_stats(partial_stats: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Merge the `value_stats` of disjoint subsets, such as days, into overall stats per group.

    Adds the within- and between-subset sums of squares, which avoids catastrophic cancellation.
    All partial stats for a group are processed in one task, so there must be few of them.
    """
    window = Window.partitionBy(*keys)
    pooled_mean = F.expr("sum(n * mean_value)").over(window) / F.sum("n").over(window)
    sum_squares = (
        "coalesce((n - 1) * sd * sd, 0) + n * pow(mean_value - pooled_mean, 2)"
    )
    return (
        partial_stats.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.expr("max(pooled_mean) AS mean_value"),
            F.expr("sum(n) AS n"),
            F.expr("sum(n_positive) AS n_positive"),
            zero_if_noise(
                F.expr(f"sqrt(try_divide(sum({sum_squares}), sum(n) - 1))")
            ).alias("sd"),
        )
    )


def filter_supported_pages(
    stats: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep pages whose visit count and mean value strictly exceed the reporting thresholds."""
    return stats.filter(
        (F.col("n") > settings.min_visits) & (F.col("mean_value") > settings.min_value)
    )


def user_totals(values: DataFrame) -> DataFrame:
    """Compute the number of `visits` and their `total` value per page and user."""
    return values.groupBy(*PAGE_KEYS, "user_id").agg(
        F.expr("count(*) AS visits"), F.expr("sum(visit_value) AS total")
    )


def sample_parts(values: DataFrame, pages: DataFrame, part_size: int) -> DataFrame:
    """Return the visit values of the materialized `pages` in ascending chunks of `part_size`.

    The output has the page keys, a zero-based `part` index and a `samples` array. Repeated values,
    such as the many zeros, are collapsed to a count before the shuffle, and distinct values are
    ranked in narrow bands, so no task holds an entire page.
    """
    if part_size < 1:
        raise ValueError(f"part_size must be at least 1, not {part_size}")
    counts = (
        look_up(values, pages.select(*PAGE_KEYS), PAGE_KEYS)
        .groupBy(*PAGE_KEYS, "visit_value")
        .count()
    )
    banded = counts.withColumn("band", value_band(F.col("visit_value")))
    ranked = Sequences(PAGE_KEYS, ["visit_value"], slice="band").fold(
        banded, end=agg_cumulative(F.sum, "count")
    )
    size_sql = f"{part_size:d}L"
    parts_sql = (
        f"explode(sequence((end - count) DIV {size_sql}, (end - 1) DIV {size_sql}))"
    )
    run_length_sql = f"int(least(end, (part + 1) * {size_sql}) - greatest(end - count, part * {size_sql}))"
    runs_sql = (
        f"sort_array(collect_list(struct(visit_value, {run_length_sql} AS copies)))"
    )
    samples_sql = f"flatten(transform({runs_sql}, run -> array_repeat(run.visit_value, run.copies)))"
    grouped_by_part = ranked.withColumn("part", F.expr(parts_sql)).groupBy(
        *PAGE_KEYS, "part"
    )
    return grouped_by_part.agg(F.expr(samples_sql).alias("samples"))


def shrink_means(stats: DataFrame, group_col: str = "page_type") -> DataFrame:
    """Shrink page means toward their group mean, adding `prior_value`, `weight` and `shrunk_value`.

    Uses the Bühlmann-Straub credibility estimate: the higher the between-page variance relative to
    the within-page variance, the more weight a page's own mean gets. `stats` is read three times.
    `group_col` must have low cardinality, as the group totals are broadcast.
    """
    priors = stats.groupBy(group_col).agg(
        F.expr("sum(n * mean_value) / sum(n) AS prior_value")
    )
    pages = stats.join(F.broadcast(priors), group_col)
    variances = (
        pages.groupBy(group_col)
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("try_divide(sum((n - 1) * sd * sd), sum(n - 1)) AS within"),
            F.expr("sum(n * pow(mean_value - prior_value, 2)) AS spread"),
            F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS exposure"),
        )
        .selectExpr(
            group_col,
            "within",
            "if(pages > 1, try_divide(spread - (pages - 1) * within, exposure), NULL) AS among",
        )
    )
    return (
        pages.join(F.broadcast(variances), group_col)
        .withColumn(
            "weight", F.expr("if(among > 0, n * among / (n * among + within), 0D)")
        )
        .withColumn(
            "shrunk_value", F.expr("weight * mean_value + (1 - weight) * prior_value")
        )
        .drop("within", "among")
    )
