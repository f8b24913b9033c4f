"""Column expressions for Student's t distribution, which Spark does not provide.

Formula numbers refer to Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# If df >= t * t >= this threshold, the tail probability is below 1e-16.
_NEGLIGIBLE_T_SQUARED = 100.0
_SERIES_ERROR = 1e-16
_STIRLING_FROM = 24
_MAX_TABULATED_DF = 500


def two_sided_tail(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t with `df >= 1` degrees of freedom.

    `df` may be fractional or in the billions; the error is about 1e-14. Both arguments are
    referenced many times, so pass plain columns rather than complex expressions.

    The tail and its complement are both incomplete beta functions (26.7.1). The one whose argument
    is at most 1/2 is evaluated as a power series (26.5.4), which converges geometrically.
    """
    half_df, t_squared = df / 2, t * t
    ratio = t_squared / df
    is_far_tail = ratio > 1
    argument = F.least(ratio, F.lit(1.0)) / (1 + ratio)
    # Terms decay geometrically, but near the centre they first rise to a peak that grows with t.
    geometric_terms = F.coalesce(math.log(_SERIES_ERROR) / F.log(argument), F.lit(0.0))
    extra_terms = F.when(is_far_tail, 0.0).otherwise(t_squared + 8 * F.abs(t) + 2)
    series = _hypergeometric(
        top=half_df + 0.5,
        bottom=F.when(is_far_tail, half_df + 1).otherwise(1.5),
        argument=argument,
        terms=F.ceil(geometric_terms + extra_terms),
    )
    prefactor = F.exp(-half_df * F.log1p(ratio)) * F.sin(F.atan(F.sqrt(ratio)))
    scaled_series = series * prefactor * _gamma_ratio(half_df) / math.sqrt(math.pi)
    p_value = (
        F.when(is_far_tail, scaled_series / half_df)
        .when(t_squared >= _NEGLIGIBLE_T_SQUARED, 0.0)
        .otherwise(F.greatest(1 - 2 * scaled_series, F.lit(0.0)))
    )
    return F.when(t.isNotNull() & ~F.isnan(t) & (df >= 1), p_value)


def critical_value(df: Column, alpha: float) -> Column:
    """Return the two-sided critical `t` at significance level `alpha`, for integer `df >= 1`.

    Small `df` use a lookup table computed once per `alpha`. Larger `df` use the asymptotic
    expansion in `1 / df` (26.7.5), which is accurate to ten digits at common significance levels.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        expansion = expansion / df + coefficient
    lookup = F.split(F.lit(",".join(map(repr, _critical_values(alpha)))), ",").cast(
        "array<double>"
    )
    return F.when(df > _MAX_TABULATED_DF, expansion).when(
        df >= 1, F.element_at(lookup, df.cast("int"))
    )


def _hypergeometric(
    top: Column, bottom: Column, argument: Column, terms: Column
) -> Column:
    """Evaluate the hypergeometric series F(top, 1; bottom; argument) using Horner's method."""

    def sum_series(params: Column) -> Column:
        a = params["top"]
        c = params["bottom"]
        z = params["argument"]
        indices_desc = F.sequence(terms, F.lit(0))
        return F.aggregate(
            indices_desc, F.lit(1.0), lambda acc, j: 1 + acc * z * (a + j) / (c + j)
        )

    # Bind the parameters to a lambda argument so they are evaluated once, not once per term.
    params = F.struct(
        top.alias("top"), bottom.alias("bottom"), argument.alias("argument")
    )
    return F.transform(F.array(params), sum_series)[0]


def _gamma_ratio(a: Column) -> Column:
    """Compute gamma(a + 1/2) / gamma(a).

    Evaluates Stirling's series at a larger argument, then applies downward recurrence to reach `a`.
    """
    steps = F.greatest(F.ceil(_STIRLING_FROM - a), F.lit(1))
    shifted_a = a + steps
    inv_sq = 1 / (shifted_a * shifted_a)
    correction = -1 / 8 + inv_sq * (1 / 192 + inv_sq * (-1 / 640 + inv_sq * 17 / 14336))
    return F.aggregate(
        F.sequence(F.lit(0), steps - 1),
        F.sqrt(shifted_a) * F.exp(correction / shifted_a),
        lambda ratio, j: ratio * (a + j) / (a + j + 0.5),
    )


@lru_cache(maxsize=None)
def _critical_values(alpha: float) -> list[float]:
    """Build the critical value lookup table by bisection on the finite series (26.7.3-4)."""
    df = np.arange(1, _MAX_TABULATED_DF + 1)[:, None]
    odd = df % 2
    j = np.arange(1, _MAX_TABULATED_DF // 2)
    factors = np.where(j < df // 2, (2 * j - 1 + odd) / (2 * j + odd), 0)

    low = np.zeros(df.shape)
    high = np.full(df.shape, math.pi / 2)
    for _ in range(55):
        angle = (low + high) / 2
        sin, cos = np.sin(angle), np.cos(angle)
        series = (df > 1) + np.cumprod(factors * cos**2, axis=1).sum(
            axis=1, keepdims=True
        )
        coverage = np.where(
            odd, (angle + sin * cos * series) * 2 / math.pi, sin * series
        )
        too_low = coverage < 1 - alpha
        low = np.where(too_low, angle, low)
        high = np.where(too_low, high, angle)
    return (np.sqrt(df) * np.tan(high)).ravel().tolist()
