"""Exact quantiles and ranks for groups of any size.

Spark's `percentile` collects all of a group's values in one task. Here, only non-skewed groups are
sorted in a single task. For hot keys, duplicate values are counted before the shuffle and then
ranked in narrow value bands that are sorted independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.operators.lookups import find_hot_keys
from pageworth.operators.sequences import Sequences, agg_overall, agg_cumulative
from pageworth.runtime import union_all

BANDS_PER_DOUBLING = 256

_LOG2_BOUND = 1100.0


def value_band(value: Column) -> Column:
    """Return a log-scale band index, non-decreasing in `value`. Each band is about 0.3% wide."""
    magnitude = F.least(F.log2(F.abs(value)), F.lit(_LOG2_BOUND)) + _LOG2_BOUND
    band = F.floor(magnitude * BANDS_PER_DOUBLING)
    return F.when(value > 0, band).when(value < 0, -band).otherwise(0)


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `rank`, the number of rows in the group with at least this value. Reads `df` twice."""
    banded = df.withColumn("_band", value_band(F.col(value_col)))
    reverse_order = Sequences(keys, [value_col], descending=True, slice="_band")
    return reverse_order.fold(banded, rank=agg_cumulative(F.sum, "1L")).drop("_band")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group with `n`, `mean` and a column for each of the named `quantiles`.

    Quantile `q` is linearly interpolated at position `q * (n - 1)` of the sorted values. Nulls are
    ignored. `frequency` optionally names a column of frequency weights. `df` is read three times,
    so it should be materialized.
    """
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(f"quantiles must lie between 0 and 1: {dict(quantiles)}")
    values = df.filter(F.col(value_col).isNotNull()).select(
        *keys,
        F.col(value_col).cast("double").alias("_value"),
        F.expr(f"{frequency or '1L'} AS _ties"),
    )
    hot_keys = find_hot_keys(values, keys)
    non_skewed = values.join(hot_keys, list(keys), "left_anti")
    skewed = (
        values.join(hot_keys, list(keys), "left_semi")
        .groupBy(*keys, "_value")
        .agg(F.expr("sum(_ties) AS _ties"))
        .withColumn("_band", value_band(F.col("_value")))
    )
    return union_all(
        _interpolate_quantiles(non_skewed, Sequences(keys, ["_value"]), quantiles),
        _interpolate_quantiles(
            skewed, Sequences(keys, ["_value"], slice="_band"), quantiles
        ),
    )


def _interpolate_quantiles(
    values: DataFrame, groups: Sequences, quantiles: Mapping[str, float]
) -> DataFrame:
    ranked = groups.fold(
        values, _end=agg_cumulative(F.sum, "_ties"), n=agg_overall(F.sum, "_ties")
    )

    def value_at(position: str) -> str:
        return f"min(if({position} < _end, _value, NULL))"

    def quantile(q: float) -> Column:
        position = f"{q!r}D * (n - 1)"
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        interpolated = f"least({low} + ({position} - floor({position})) * ({high} - {low}), {high})"
        return F.expr(f"if({low} = {high}, {low}, {interpolated})")

    return ranked.groupBy(*groups.keys, "n").agg(
        F.expr("sum(_value * _ties) / n AS mean"),
        *(quantile(float(q)).alias(name) for name, q in quantiles.items()),
    )
