"""Significance tests and confidence intervals for page values, using Student's t distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Precision, Settings
from pageworth.functions.student_t import critical_value, two_sided_tail
from pageworth.operators.lookups import look_up
from pageworth.operators.quantiles import value_band
from pageworth.operators.sequences import Sequences, agg_overall, agg_cumulative
from pageworth.runtime import materialize

# P-values below this threshold are reported as 0.
P_VALUE_FLOOR = 1e-6


def with_precision_test(
    stats: DataFrame,
    precision: Precision = DEFAULTS.precision,
    mean_col: str = "mean_value",
    sd_col: str = "sd",
    n_col: str = "n",
) -> DataFrame:
    """Test whether the mean's relative error is within `precision.percent`.

    Adds `t`, `p_value` and `reliable`, where `t` is the tolerance in standard errors. A page with
    zero variance passes with `p_value` 0 and a null `t`. Otherwise, if an input is null or the
    sample size is below 2, both are null and the page fails.
    """
    tolerance = F.col(mean_col) * (precision.percent / 100)
    t_stat = F.when(
        F.col(n_col) >= 2, F.try_divide(tolerance, F.col(sd_col) / F.sqrt(n_col))
    )
    test_stats = stats.withColumns(
        {"t": t_stat, "_df": F.col(n_col).cast("double") - 1}
    )
    return (
        _with_p_value(test_stats)
        .withColumn(
            "p_value", F.when(F.col(sd_col) == 0, 0.0).otherwise(F.col("p_value"))
        )
        .withColumn(
            "reliable", F.coalesce(F.col("p_value") < precision.cutoff, F.lit(False))
        )
    )


def with_welch_test(stats: DataFrame, first: str, second: str) -> DataFrame:
    """Add `t` and `p_value` from Welch's two-sided t-test for equal means.

    A sample named `x` is read from the columns `n_x`, `mean_x` and `sd_x`, and needs at least two
    observations. The results are null if both samples have zero variance.
    """
    se1_sq, se2_sq = (
        f"(pow(sd_{sample}, 2) / n_{sample})" for sample in (first, second)
    )
    t_stat = f"try_divide(mean_{second} - mean_{first}, sqrt({se1_sq} + {se2_sq}))"
    dof_denom = f"try_divide(pow({se1_sq}, 2), n_{first} - 1) + try_divide(pow({se2_sq}, 2), n_{second} - 1)"
    dof = f"greatest(try_divide(pow({se1_sq} + {se2_sq}, 2), {dof_denom}), 1D)"
    return _with_p_value(stats.withColumns({"t": F.expr(t_stat), "_df": F.expr(dof)}))


def with_t_interval(stats: DataFrame, alpha: float) -> DataFrame:
    """Add `t_critical`, `half_width` and `relative_half_width` of the `1 - alpha` t-interval."""
    return (
        stats.withColumn("t_critical", critical_value(F.col("n") - 1, alpha))
        .withColumn("half_width", F.expr("t_critical * sd / sqrt(n)"))
        .withColumn(
            "relative_half_width", F.expr("try_divide(half_width, abs(mean_value))")
        )
    )


def calibration(
    trials: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the t-interval and the precision test on `trials` with a known true `mean_value`.

    Each trial has a `sample_size`, `mean` and `sd`. Per group, `coverage` is the fraction of trials
    whose interval contains the true mean, `pass_share` the fraction that pass the test, and
    `false_pass_share` the fraction that pass even though their error exceeds the tolerance.
    """
    tolerance = settings.precision.percent / 100
    true_mean = F.col("mean_value")
    standard_error = F.expr("sd / sqrt(sample_size)")
    abs_error = F.abs(F.col("mean") - true_mean)
    half_width, test_half_width = (
        critical_value(F.col("sample_size") - 1, alpha) * standard_error
        for alpha in (settings.resampling.alpha, settings.precision.cutoff)
    )
    passes_test = (F.col("sd") == 0) | (F.abs("mean") * tolerance > test_half_width)
    indicators = {
        "coverage": abs_error <= half_width + 1e-9 * F.abs(true_mean),
        "pass_share": passes_test,
        "false_pass_share": passes_test & (abs_error > tolerance * F.abs(true_mean)),
    }
    return trials.groupBy(*keys).agg(
        *(
            F.avg(indicator.cast("int")).alias(name)
            for name, indicator in indicators.items()
        )
    )


def sample_size_needed(mean: Column, sd: Column, precision: Precision) -> Column:
    """Return the minimum sample size that passes the precision test for this `mean` and `sd`.

    The normal approximation gives a lower bound. The heavier tails of the t distribution add only
    a few observations, so a short linear search is enough. Null if the size would overflow a long.
    """
    z = NormalDist().inv_cdf(1 - precision.cutoff / 2)
    effect_size = F.try_divide(F.abs(mean) * (precision.percent / 100), sd)
    lower_bound = F.pow(F.try_divide(F.lit(z), effect_size), 2.0)
    min_size = F.when(lower_bound < 2.0**62, F.greatest(F.floor(lower_bound), F.lit(2)))
    max_size = min_size + (math.ceil(z * z) + 4)
    passing_sizes = F.filter(
        F.sequence(min_size, max_size),
        lambda size: effect_size * F.sqrt(size)
        > critical_value(size - 1, precision.cutoff),
    )
    return F.coalesce(F.get(passing_sizes, 0), max_size)


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add `q_value`, the Benjamini-Hochberg adjustment of `p_value` over all rows.

    This requires each p-value's rank and a running minimum in descending order. Both are computed
    over the distinct p-values, bucketed into bands to avoid a single-partition sort.
    `p_value` must not be null.
    """
    tests = materialize(tests)
    p_counts = (
        tests.groupBy("p_value")
        .count()
        .withColumn("band", value_band(F.col("p_value")))
    )
    ranked = Sequences([], ["p_value"], slice="band").fold(
        p_counts,
        rank=agg_cumulative(F.sum, "count"),
        family=agg_overall(F.sum, "count"),
    )
    adjusted = Sequences([], ["p_value"], True, "band", partitioned_by=["band"]).fold(
        ranked, q_value=agg_cumulative(F.min, "p_value * (family / rank)")
    )
    return look_up(
        tests, materialize(adjusted.select("p_value", "q_value")), ["p_value"]
    )


def _with_p_value(tests: DataFrame) -> DataFrame:
    """Compute `p_value` from the `t` and `_df` columns, then drop `_df`.

    The tail probability is expensive, so it is wrapped in a generator (`explode`) to stop Spark
    from inlining it into downstream filters and projections.
    """
    tail_prob = F.explode(F.array(two_sided_tail(F.col("t"), F.col("_df"))))
    return (
        tests.withColumn("p_value", tail_prob)
        .withColumn("p_value", F.expr(f"if(p_value < {P_VALUE_FLOOR}, 0D, p_value)"))
        .drop("_df")
    )
