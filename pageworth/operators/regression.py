"""Linear models fitted from sufficient statistics.

A single aggregation reduces the input to a table whose size depends only on the features. The
model is solved exactly from that table, so iterations never rescan the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 200_000


def fit_ridge(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, penalty: float
) -> tuple[int, list[float]]:
    """Fit a ridge regression and return the row count and coefficients, intercept first.

    Empty input yields no coefficients. The L2 `penalty` must be positive and does not apply to
    the intercept.
    """
    terms = ["1D", *(f"double(`{name}`)" for name in feature_cols)]
    products = (
        f"sum({left} * {right})"
        for left in terms
        for right in [*terms, f"`{target_col}`"]
    )
    count, sums = df.selectExpr("count(*)", f"array({', '.join(products)})").first()
    if count == 0:
        return 0, []
    moments = np.reshape(sums, (len(terms), len(terms) + 1))
    penalties = np.diag([0.0] + [penalty] * len(feature_cols))
    return count, np.linalg.solve(moments[:, :-1] + penalties, moments[:, -1]).tolist()


@dataclass(frozen=True)
class Feature:
    """A categorical feature clamped to levels 0 to `levels - 1`. Null maps to the last level."""

    value: Column
    levels: int

    @property
    def level(self) -> Column:
        return F.greatest(F.least(self.value, F.lit(self.levels - 1)), F.lit(0)).cast(
            "int"
        )


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model with one coefficient in `points` per level of each feature."""

    features: Sequence[Feature]
    intercept: float
    points: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Feature],
        label_col: str,
        penalty: float = 1.0,
    ) -> Scorecard:
        """Fit the model to the boolean `label_col` with a ridge penalty.

        Only integer counts are collected to the driver, so the fit is independent of partitioning.
        """
        sizes = [feature.levels for feature in features]
        if math.prod(sizes) > MAX_CELLS:
            raise ValueError(
                f"the features have more than {MAX_CELLS} combinations of levels"
            )
        cell_counts = df.groupBy(*(feature.level for feature in features)).agg(
            F.count(label_col), F.count_if(label_col)
        )
        table = np.array(sorted(cell_counts.collect()), dtype=np.int64).reshape(
            -1, len(sizes) + 2
        )
        one_hot = [np.eye(size)[table[:, index]] for index, size in enumerate(sizes)]
        design = np.hstack([np.ones((len(table), 1)), *one_hot])
        intercept, *weights = _maximise_likelihood(
            design, table[:, -2], table[:, -1], penalty
        )
        points = [
            part.tolist() for part in np.split(np.array(weights), np.cumsum(sizes)[:-1])
        ]
        return cls(features, float(intercept), points)

    def probability(self) -> Column:
        """The predicted probability, strictly between 0 and 1."""
        logit = F.lit(self.intercept)
        for feature, points in zip(self.features, self.points):
            logit += F.get(F.lit(list(points)), feature.level)
        return 1 / (1 + F.exp(-F.least(logit, F.lit(30.0))))


def _maximise_likelihood(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a penalised binomial regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probs - successes) + penalty * weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights
