"""Classify page values by two reliability criteria: minimum support and precision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.operators.significance import sample_size_needed, with_precision_test


def with_verdict(stats: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `p_value`, `reliable`, `supported`, `verdict` and `missing_visits` to `value_stats`.

    `missing_visits` is the number of additional visits needed for a "trusted" verdict, assuming
    the mean and standard deviation stay the same. It is null if no sample size would be enough,
    or if the page has a single visit, since its standard deviation is then undefined.
    """
    mean, sd, n, is_reliable = map(F.col, ("mean_value", "sd", "n", "reliable"))
    above_min_value = mean > settings.min_value
    above_min_visits = n > settings.min_visits
    verdict = (
        F.when(~above_min_value, "below_minimum")
        .when(above_min_visits & is_reliable, "trusted")
        .when(above_min_visits, "imprecise")
        .when(is_reliable, "thin")
        .otherwise("unknown")
    )
    n_for_precision = F.when(is_reliable, n).otherwise(
        sample_size_needed(mean, sd, settings.precision)
    )
    n_required = F.greatest("_needed", F.lit(settings.min_visits + 1))
    return (
        with_precision_test(stats, settings.precision)
        .withColumns(
            {"supported": above_min_value & above_min_visits, "verdict": verdict}
        )
        .withColumn("_needed", F.when(above_min_value, n_for_precision))
        .withColumn(
            "missing_visits", F.when(F.col("_needed").isNotNull(), n_required - n)
        )
        .drop("t", "_needed")
    )
