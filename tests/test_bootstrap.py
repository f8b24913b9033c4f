"""Tests for the bootstrap against theoretical results and an in-memory reference implementation."""

import math
from collections import defaultdict
from inspect import signature

import numpy as np
import pytest

from pageworth import Resampling, Settings
from pageworth.operators import bootstrap
from pageworth.operators.draws import resample_sums, count_draws_below
from pageworth.plans import exports, reports, uncertainty
from pageworth.sources.literals import literal_rows
from tests.compare import assert_same_rows, collect_sorted_rows, run_reference_sql

SCHEMA = "page string, unit bigint, value double"

# The report's cap on draws, which must not apply to user or page-type intervals.
FEW_DRAWS_SETTINGS = Settings(resampling=Resampling(max_draws=20))

# Allowed percentile range in the true distribution for each bound of a 1,000-replicate interval.
ALLOWED_PERCENTILES = {
    "boot_median": (40, 60),
    "ci_low": (0.5, 7),
    "ci_high": (93, 99.5),
}


def assert_plausible_interval(row, totals, weights=None, draws=None):
    totals = np.asarray(totals, dtype=float)
    weights = np.ones(len(totals)) if weights is None else np.asarray(weights)
    rng = np.random.default_rng(0)
    index_batches = (
        rng.integers(len(totals), size=(100, draws or len(totals))) for _ in range(50)
    )
    means = np.concatenate(
        [totals[idx].sum(1) / weights[idx].sum(1) for idx in index_batches]
    )
    for name, percentiles in ALLOWED_PERCENTILES.items():
        low, high = np.percentile(means, percentiles)
        assert low - 1e-9 <= row[name] <= high + 1e-9, (name, row)
    assert row.ci_low <= row.boot_median <= row.ci_high


def make_skewed_rows(page: str, size: int):
    rng = np.random.default_rng(size)
    values = rng.lognormal(2, 1, size) * (rng.random(size) < 0.3)
    return [(page, unit, value) for unit, value in enumerate(values.tolist())]


@pytest.fixture(scope="module")
def values_by_page(site):
    values = run_reference_sql(site, "visit_page_values").to_pandas()
    return dict(iter(values.groupby(["page_type", "page_id"])))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(bootstrap, "BLOCK_UNITS", 16)


def test_block_draw_counts_follow_multinomial_distribution():
    bounds = np.array([0, 1, 130, 131, 700, 1000])
    draws = np.full(40_000, 200)
    counts = np.diff(
        [count_draws_below(-5, int(bound), 1000, draws) for bound in bounds], axis=0
    )
    probabilities = np.diff(bounds) / 1000
    assert counts.min() >= 0 and (counts.sum(axis=0) == 200).all()
    assert counts.mean(axis=1) == pytest.approx(200 * probabilities, rel=0.04)
    covariance = 200 * (np.diag(probabilities) - np.outer(probabilities, probabilities))
    assert np.cov(counts) == pytest.approx(covariance, abs=1)


def test_each_replicate_uses_requested_draw_count():
    draws = np.array([0, 3, 0, 100_000, 1, 0])
    sums = resample_sums(np.random.default_rng(0), [np.ones(7), np.full(7, 2.0)], draws)
    assert sums.tolist() == [draws.tolist(), (2 * draws).tolist()]


def test_multi_block_group_has_expected_mean_and_standard_error(
    spark, small_blocks, large_tables
):
    rows = make_skewed_rows("big", 3000) + make_skewed_rows("small", 40)
    replicates = bootstrap.replicate_means(
        literal_rows(spark, rows, SCHEMA),
        ["page"],
        "unit",
        "value",
        Resampling(max_draws=500),
    ).toPandas()
    for page, size in {"big": 500, "small": 40}.items():
        values = np.array([value for name, _, value in rows if name == page])
        page_replicates = replicates[replicates.page == page]
        std_error = values.std() / math.sqrt(size)
        assert sorted(page_replicates.replicate) == list(range(1, 1001))
        assert set(page_replicates.sample_size) == {size}
        assert (
            abs(page_replicates.replicate_mean.mean() - values.mean())
            < 0.15 * std_error
        )
        assert page_replicates.replicate_mean.std() == pytest.approx(std_error, rel=0.1)


def test_draws_depend_only_on_seed_and_group(spark, small_blocks):
    def collect_replicates(rows, partitions, seed=1234):
        units_df = literal_rows(spark, rows, SCHEMA).repartition(partitions)
        resampling = Resampling(replicates=50, seed=seed)
        means = bootstrap.replicate_means(
            units_df, ["page"], "unit", "value", resampling
        )
        return collect_sorted_rows(means.where("page = 'a'"))

    rows = make_skewed_rows("a", 200)
    baseline = collect_replicates(rows, 1)
    assert_same_rows(
        collect_replicates(rows[::-1] + make_skewed_rows("b", 90), 5),
        baseline,
        tolerance=1e-13,
    )
    assert not set(collect_replicates(rows, 1, seed=1)) & set(baseline)


def test_intervals_of_degenerate_groups(spark):
    rows = [("constant", unit, 0.1) for unit in range(7)]
    rows += [
        ("zeros", 0, 0.0),
        ("zeros", 1, 0.0),
        ("one", 0, 7.0),
        ("coin", 0, 0),
        ("coin", 1, 1),
    ]
    means = bootstrap.replicate_means(
        literal_rows(spark, rows, SCHEMA), ["page"], "unit", "value"
    )
    assert collect_sorted_rows(bootstrap.percentile_interval(means, ["page"])) == [
        ("coin", 0.5, 0.0, 1.0),
        ("constant", 0.1, 0.1, 0.1),
        ("one", 7.0, 7.0, 7.0),
        ("zeros", 0.0, 0.0, 0.0),
    ]


def test_single_zero_is_sampled_despite_exclusion_from_blocks(spark, small_blocks):
    rows = [("a", unit, 5.0 if unit else 0.0) for unit in range(100)]
    means = bootstrap.replicate_means(
        literal_rows(spark, rows, SCHEMA), ["page"], "unit", "value"
    )
    zeros_drawn = (100 - means.toPandas().replicate_mean * 20).round(6)
    assert set(zeros_drawn) <= set(range(12))
    assert zeros_drawn.mean() == pytest.approx(1, abs=0.15)


def test_intervals_of_array_column(spark):
    squares = [float(i**2) for i in range(30)]
    samples = [[0.1] * 3, [7.0], [0.0, 1.0], [], None, squares, squares]
    df = literal_rows(spark, list(enumerate(samples)), "line int, sample array<double>")
    df = df.repartition(3)
    intervals = [
        row[1:]
        for row in collect_sorted_rows(bootstrap.with_array_interval(df, "sample"))
    ]
    assert intervals[:5] == [
        (0.1,) * 3,
        (7.0,) * 3,
        (0.5, 0.0, 1.0),
        (None,) * 3,
        (None,) * 3,
    ]
    assert intervals[5] == intervals[6]


def test_interval_widens_with_fewer_draws_or_higher_confidence(spark):
    df = literal_rows(spark, [(np.arange(400.0),)], "sample array<double>")

    def compute_width(**options) -> float:
        row = bootstrap.with_array_interval(
            df, "sample", Resampling(4000, **options)
        ).first()
        return row.ci_high - row.ci_low

    baseline_width = compute_width(max_draws=None)
    assert compute_width(max_draws=100) == pytest.approx(2 * baseline_width, rel=0.1)
    assert compute_width(sample_size=1600, max_draws=100) == pytest.approx(
        baseline_width / 2, rel=0.1
    )
    assert compute_width(alpha=0.32) == pytest.approx(baseline_width / 1.96, rel=0.1)


def test_resample_is_uniform_and_deterministic(spark, small_blocks):
    def collect_resample(rows, partitions):
        units_df = literal_rows(spark, rows, SCHEMA).repartition(partitions)
        sampled_df = bootstrap.resample(
            units_df, ["page"], "unit", Resampling(sample_size=20_000)
        )
        return collect_sorted_rows(sampled_df.where("page = 'a'"))

    rows = make_skewed_rows("a", 100)
    sampled_rows = collect_resample(rows, 1)
    assert sampled_rows == collect_resample(rows[::-1] + make_skewed_rows("b", 5), 4)
    assert {(page, unit, value) for page, _, unit, value in sampled_rows} == set(rows)
    chi_square = (
        (np.bincount([row[2] for row in sampled_rows]) - 200) ** 2 / 200
    ).sum()
    assert 55 < chi_square < 155


def test_resamples_every_page_with_replacement(spark, site, values_by_page):
    samples_by_page = defaultdict(list)
    for *page, draw, visit_id, value in collect_sorted_rows(
        uncertainty.resample_visit_values(spark, site)
    ):
        samples_by_page[tuple(page)].append((draw, visit_id, value))
    assert samples_by_page.keys() == values_by_page.keys()
    for page, values in values_by_page.items():
        n, (draws, visits, sampled_values) = len(values), zip(*samples_by_page[page])
        value_by_visit = dict(zip(values.visit_id, values.visit_value))
        assert sorted(draws) == list(range(1, n + 1))
        assert np.allclose(sampled_values, [value_by_visit[visit] for visit in visits])
        assert abs(len(set(visits)) - n * (1 - (1 - 1 / n) ** n)) <= 2 * math.sqrt(n)


def test_rank_intervals_match_per_replicate_ranks(spark, messy_site):
    settings = Settings(min_visits=20, resampling=Resampling(replicates=200, alpha=0.2))
    replicates = uncertainty.replicate_means(spark, messy_site, settings).toPandas()
    ranks = replicates.groupby("replicate").replicate_mean.rank("max", ascending=False)
    ranks_by_page = dict(
        iter(ranks.groupby([replicates.page_type, replicates.page_id]))
    )

    rows = uncertainty.page_rank_intervals(spark, messy_site, 3, settings).collect()
    assert len(rows) == len(ranks_by_page) > 5
    for row in rows:
        page_ranks = ranks_by_page[row[:2]]
        assert row.page_rank == sum(
            other.mean_value >= row.mean_value for other in rows
        )
        assert row.best_rank == math.floor(page_ranks.quantile(0.1))
        assert row.worst_rank == math.ceil(page_ranks.quantile(0.9))
        assert row.top_chance == pytest.approx((page_ranks <= 3).mean())


def test_large_page_ranks_use_full_size_resamples(spark, monkeypatch):
    # The means differ by six standard errors, but by only two when sampling 50,000 visits.
    visits = spark.range(800_000).selectExpr(
        "1 AS page_type",
        "string(id % 2) AS page_id",
        "id AS visit_id",
        "double(id DIV 2 % 10000 < 5000 + 67 * (id % 2)) AS visit_value",
    )
    monkeypatch.setattr(reports, "visit_page_values", lambda *args: visits)
    settings = Settings(resampling=Resampling(replicates=400, alpha=0.001))
    ranks = uncertainty.page_rank_intervals(spark, "unused", top=1, settings=settings)
    assert collect_sorted_rows(
        ranks.select("page_id", "best_rank", "worst_rank", "top_chance")
    ) == [
        ("0", 2, 2, 0.0),
        ("1", 1, 1, 1.0),
    ]


def test_page_type_intervals(spark, site):
    views = run_reference_sql(site, "downstream_revenue").to_pandas()
    values = views.groupby(["page_type", "visit_id"]).downstream_revenue.mean()
    rows = uncertainty.page_type_bootstrap(spark, site, FEW_DRAWS_SETTINGS).collect()
    assert {row.page_type for row in rows} == set(views.page_type)
    for row in rows:
        sample = values[row.page_type]
        assert (row.n, row.mean_value) == pytest.approx((len(sample), sample.mean()))
        assert_plausible_interval(row, sample)


def test_intervals_of_exported_samples(spark, site):
    rows = exports.bootstrap_sample_file(spark, site).orderBy("line_id").collect()
    samples = run_reference_sql(site, "read_sample_file")["samples"].to_pylist()
    assert len(rows) == len(samples)
    for row, sample in zip(rows, samples):
        if sample:
            assert_plausible_interval(row, sample, draws=min(len(sample), 50_000))
        else:
            assert row[-3:] == (None, None, None)
