"""Tests that compare sliced windows and exact quantiles with brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pageworth.operators.quantiles import exact_quantiles, value_band, with_rank
from pageworth.operators.sequences import (
    Sequences,
    agg_preceding,
    agg_overall,
    agg_cumulative,
)
from pageworth.sources.literals import literal_rows
from tests.compare import assert_same_rows

SCHEMA = "key string, time int, part int, value bigint"


def make_sequence_rows(ties: bool):
    rng = random.Random(3)
    sample_fn = rng.choices if ties else rng.sample
    return [
        (key, time, time // 10, rng.choice([None, rng.randrange(-9, 99)]))
        for key, size in [("hot", 150), ("sparse", 6), ("single", 1), (None, 20)]
        for time in sample_fn(range(-100, 100), k=size)
    ]


def aggregate_non_null(agg_fn, rows):
    values = [row[3] for row in rows if row[3] is not None]
    return agg_fn(values) if values else None


@pytest.mark.parametrize("part", [None, "part"])
@pytest.mark.parametrize("sign", [1, -1])
def test_lag_and_preceding_aggregates_span_slices(spark, part, sign):
    rows = make_sequence_rows(ties=False)
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        preceding_rows = [other for other in group if sign * other[1] < sign * row[1]]
        previous_row = max(
            preceding_rows, key=lambda other: sign * other[1], default=[None] * 4
        )
        expected.append(
            (*row, previous_row[3], aggregate_non_null(max, preceding_rows))
        )

    sequences = Sequences(["key"], ["time"], descending=sign < 0, slice=part)
    actual_df = sequences.previous(literal_rows(spark, rows, SCHEMA), last="value")
    assert_same_rows(
        sequences.fold(actual_df, top=agg_preceding(F.max, "value")), expected
    )


@pytest.mark.parametrize("part", [None, "part"])
@pytest.mark.parametrize("sign", [1, -1])
def test_cumulative_and_overall_aggregates_include_ties(spark, part, sign):
    rows = make_sequence_rows(ties=True)
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        window_rows = [other for other in group if sign * other[1] <= sign * row[1]]
        expected.append(
            (
                *row,
                aggregate_non_null(sum, window_rows),
                aggregate_non_null(min, window_rows),
                aggregate_non_null(sum, group),
            )
        )

    actual_df = Sequences(["key"], ["time"], descending=sign < 0, slice=part).fold(
        literal_rows(spark, rows, SCHEMA),
        running=agg_cumulative(F.sum, "value"),
        lowest=agg_cumulative(F.min, "value"),
        total=agg_overall(F.sum, "value"),
    )
    assert_same_rows(actual_df, expected)


def test_value_bands_are_non_decreasing(spark):
    magnitudes = [5e-324, 1e-300, 0.5, 1.0, 1.0 + 2**-52, 1.01, 1e308, float("inf")]
    values = [
        *(-magnitude for magnitude in reversed(magnitudes)),
        -0.0,
        0.0,
        *magnitudes,
    ]
    df = literal_rows(spark, [(value,) for value in values], "x double")
    bands = [row[0] for row in df.select(value_band(F.col("x"))).collect()]
    assert bands == sorted(bands)
    assert bands[values.index(1.0)] < bands[values.index(1.01)]


KEYS = st.sampled_from(["a", "b", None])
VALUES = st.one_of(st.none(), st.sampled_from([0.0, 1.5]), st.floats(-1e6, 1e6))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(KEYS, VALUES, st.integers(1, 4)), min_size=9))
@example([("a", 7.0, 1), ("b", None, 1)])
def test_exact_quantiles_match_numpy(spark, rows):
    levels = {"least": 0.0, "low": 0.025, "median": 0.5, "most": 1.0}
    samples = defaultdict(list)
    for key, value, count in rows:
        if value is not None:
            samples[key] += [value] * count
    expected = [
        (key, len(sample), *np.quantile(sample, list(levels.values())).tolist())
        for key, sample in samples.items()
    ]
    values_df = literal_rows(spark, rows, "key string, value double, times int")
    actual_df = exact_quantiles(values_df, ["key"], "value", levels, frequency="times")
    assert_same_rows(actual_df.drop("mean"), expected)


def test_banded_quantiles_are_exact_for_hot_key(spark, large_tables):
    rng = np.random.default_rng(5)
    samples = {"hot": rng.normal(0, 50, 3000).round(1), "small": rng.normal(0, 1, 7)}
    rows = [
        (key, value) for key, sample in samples.items() for value in sample.tolist()
    ]
    levels = {"least": 0.0, "median": 0.5, "high": 0.975}
    values_df = literal_rows(spark, rows, "key string, value double")
    assert_same_rows(
        exact_quantiles(values_df, ["key"], "value", levels),
        [
            (
                key,
                len(sample),
                sample.mean(),
                *np.quantile(sample, list(levels.values())),
            )
            for key, sample in samples.items()
        ],
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(values_df, ["key"], "value", {"high": 99})


def test_ranks_descending_and_assigns_max_rank_to_ties(spark):
    ranks = [
        ("a", 9.0, 1),
        ("a", 1.0001, 2),
        ("a", 1.0, 4),
        ("a", 1.0, 4),
        ("a", -2.0, 5),
    ]
    ranks += [("b", 0.0, 1)]
    values_df = literal_rows(
        spark, ranks, "key string, value double, rank bigint"
    ).drop("rank")
    assert_same_rows(with_rank(values_df, ["key"], "value"), ranks)
