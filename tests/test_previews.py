"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest

from pageworth.plans import previews
from tests.compare import collect_sorted_rows, run_reference_sql

PAGE_KEY = ["page_type", "page_id"]


@pytest.fixture(params=["site", "messy_site"])
def location(request):
    return request.getfixturevalue(request.param)


def test_audience_approximates_distinct_user_count(spark, location):
    pages = (
        run_reference_sql(location, "classified_views")
        .to_pandas()
        .groupby(PAGE_KEY)
        .user_id
    )
    view_counts = pages.size().to_dict()
    user_counts = pages.nunique().to_dict()
    estimates = previews.approx_page_audience(spark, location).collect()
    assert {row[:2]: row.views for row in estimates} == view_counts
    assert {row[:2]: row.users for row in estimates} == pytest.approx(
        user_counts, rel=0.05
    )


@pytest.mark.parametrize("min_share", [0.001, 0.07])
def test_finds_all_frequent_pages(spark, location, min_share):
    views = run_reference_sql(location, "classified_views").to_pandas()
    counts = views.groupby(PAGE_KEY).size()
    frequent = counts[counts >= min_share * len(views)]
    actual_df = previews.approx_frequent_pages(spark, location, min_share)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        (*page, n, len(views)) for page, n in frequent.items()
    )


@pytest.mark.parametrize("per_merge", [2, 1024])
def test_frequent_pages_stay_within_error_bound_on_sketch_overflow(
    spark, site, tmp_path, monkeypatch, per_merge
):
    views_df = spark.read.parquet(f"{site}/page_views.parquet")
    views_df.repartitionByRange(8, "eventtime").write.parquet(
        f"{tmp_path}/page_views.parquet"
    )
    monkeypatch.setattr(previews, "SKETCHES_PER_MERGE", per_merge)
    monkeypatch.setattr(previews, "MIN_TRACKED_PAGES", 1)
    counts = (
        run_reference_sql(site, "classified_views").to_pandas().groupby(PAGE_KEY).size()
    )
    min_views = 0.02 * counts.sum()
    estimates = previews.approx_frequent_pages(spark, str(tmp_path), 0.02).collect()
    approx_counts = {row[:2]: row.views for row in estimates}
    assert (
        len(counts) > 5000
        and set(counts[counts >= min_views].index) <= set(approx_counts) != set()
    )
    assert all(
        abs(estimate - counts[page]) < min_views / 2
        for page, estimate in approx_counts.items()
    )


def test_quantile_estimates_stay_within_rank_error_bound(spark, location):
    values = (
        run_reference_sql(location, "visit_page_values")
        .to_pandas()
        .query("visit_value > 0")
    )
    estimates = previews.approx_value_quantiles(spark, location).collect()
    assert {row.page_type for row in estimates} == set(values.page_type)
    for row in estimates:
        sorted_values = sorted(values.visit_value[values.page_type == row.page_type])
        assert row.n == len(sorted_values)
        for q, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            low = sorted_values[max(math.floor((q - 0.002) * row.n), 1) - 1]
            high = sorted_values[min(math.ceil((q + 0.002) * row.n) + 1, row.n) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9
