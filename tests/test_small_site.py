"""Test about thirty jobs on a synthetic two-user site against hand-computed expected rows.

The pages are category "1", product "7" and offers "a" and "b". The page values per visit are:

    visit 1, ann, first day     category 10, product 10, a 10, b 10
    visit 2, ann, next day      product 3 (6 and 0), a 6
    visit 3, bob, first day     product 0
    visit 4, bob, first day     product 2 (the same view, within the grace period)
    visit 6, bob, a week later  b 6, product 6
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from math import sqrt

import pytest

from pageworth.plans import (
    audits,
    breakdowns,
    coverage,
    journeys,
    previews,
    reports,
    robustness,
    stages,
    uncertainty,
)
from tests.compare import assert_same_rows
from tests.made_up import (
    DAY_S,
    NOON_EPOCH,
    cpa,
    cpc,
    date_at_offset,
    view,
    visit,
    write_logs,
)

WEEK_S = 7 * DAY_S
FIRST, NEXT, THIRD, LAST = (date_at_offset(days * DAY_S) for days in (0, 1, 2, 7))
CATEGORY = (3, "1")
PRODUCT = (1, "7")
A = (4, "a")
B = (4, "b")
CPC, CPA = "cpc click", "cpa click"

LOGS = {
    "visits": [
        visit(1, "ann", 0, 100),
        visit(2, "ann", DAY_S, 100),
        visit(3, "bob", 0, 50),
        visit(4, "bob", 49, 11),  # overlaps visit 3 by one second
        visit(5, "bob", 60, 10),  # adjacent to visit 4, no overlap
        visit(6, "bob", WEEK_S, 10),
        visit(7, "bob", 500, None),
        visit(8, "", 0, 100),
    ],
    "page_views": [
        view("ann", -60, "/catalog/1"),  # the first second of the grace period
        *[view("ann", 10, "/product/7")] * 2,
        view("ann", 20, "/offer/b"),
        view("ann", 20, "/offer/a"),  # same timestamp as b, but sorts first
        view("ann", 100, "/catalog/1"),  # outside the visit: the end time is exclusive
        view("ann", DAY_S, "/catalog/1"),  # a reload, a day later
        view("ann", DAY_S + 10, "/product/7"),
        view("ann", DAY_S + 30, "/offer/a"),
        view("ann", DAY_S + 40, "/product/7"),
        view(
            "bob", -1, "/product/7", day=THIRD
        ),  # one second before visit 5's grace period
        view("bob", WEEK_S, "/offer/b"),
        view("bob", WEEK_S + 1, "/product/7"),
        view("ann", 5, "/search?q=1"),
        view("bob", 5, "/search/all"),
        view("bob", 6, ""),
        view("bob", 7, None),
    ],
    # A price of 10 is worth 3 roubles.
    "cpc_clicks": [
        cpc("ann", -1, 100),  # the grace period does not apply to clicks
        *[cpc("ann", 20, 10)] * 2,
        cpc("ann", 60, None),
        cpc("ann", 100, 20),
        cpc("ann", DAY_S + 5, 10),
        cpc("ann", DAY_S + 35, 20),
        cpc("bob", 65, 10),
        cpc("bob", WEEK_S + 1, 20),
    ],
    # An offer price of 1,000 is worth 1 rouble.
    "cpa_clicks": [cpa("ann", 50, 4000), cpa("bob", 55, 2000)],
}

# Maps each job to (columns to compare, expected rows). An empty string selects all columns.
# Times are in seconds from noon.
EXPECTED = {
    stages.previous_pages: (
        "event_time page_id prev_page_id reload",
        [
            *[(-60, "1", None, False), (10, "7", "1", False), (10, "7", "7", True)],
            *[(20, "a", "7", False), (20, "b", "a", False), (100, "1", "b", False)],
            *[(DAY_S, "1", "1", True), (DAY_S + 10, "7", "1", False)],
            *[(DAY_S + 30, "a", "7", False), (DAY_S + 40, "7", "a", False)],
            *[
                (-1, "7", None, False),
                (WEEK_S, "b", "7", False),
                (WEEK_S + 1, "7", "b", False),
            ],
        ],
    ),
    stages.counted_visits: (
        "visit_id visit_end",
        [
            (1, 100),
            (2, DAY_S + 100),
            (3, 50),
            (4, 60),
            (5, 70),
            (6, WEEK_S + 10),
            (7, None),
        ],
    ),
    stages.viewed_visit_ids: ("", [(1,), (2,), (3,), (4,), (6,)]),
    stages.visits_with_views: (
        "visit_id event_time price",
        [
            *[(1, -60, 0.0), (1, 10, 0.0), (1, 50, 4.0), (1, 60, None)],
            *[(1, 20, 0.0), (1, 20, 3.0)] * 2,
            *[(2, DAY_S + 5, 3.0), (2, DAY_S + 10, 0.0), (2, DAY_S + 30, 0.0)],
            *[
                (2, DAY_S + 35, 6.0),
                (2, DAY_S + 40, 0.0),
                (3, -1, 0.0),
                (4, -1, 0.0),
                (4, 55, 2.0),
            ],
            *[(6, WEEK_S, 0.0), (6, WEEK_S + 1, 0.0), (6, WEEK_S + 1, 6.0)],
        ],
    ),
    reports.page_lifetimes: (
        "page_id mean_value first_time last_time",
        [
            *[("1", 10.0, -60, -60), ("7", 4.2, -1, WEEK_S + 1)],
            *[("a", 8.0, 20, DAY_S + 30), ("b", 8.0, 20, WEEK_S)],
        ],
    ),
    breakdowns.page_value_by_click_kind: (
        "",
        [
            *[(*CATEGORY, 1, 6.0, 4.0, 0.4), (*PRODUCT, 5, 3.0, 1.2, 2 / 7)],
            *[(*A, 2, 6.0, 2.0, 0.25), (*B, 2, 6.0, 2.0, 0.25)],
        ],
    ),
    breakdowns.page_value_rolling_week: (
        "",
        [
            *[(*CATEGORY, FIRST, 1, 10.0, 1, 10.0), (*PRODUCT, FIRST, 3, 4.0, 3, 4.0)],
            *[(*PRODUCT, NEXT, 1, 3.0, 4, 3.75), (*PRODUCT, LAST, 1, 6.0, 2, 4.5)],
            *[(*A, FIRST, 1, 10.0, 1, 10.0), (*A, NEXT, 1, 6.0, 2, 8.0)],
            *[(*B, FIRST, 1, 10.0, 1, 10.0), (*B, LAST, 1, 6.0, 1, 6.0)],
        ],
    ),
    breakdowns.page_type_value_totals: (
        "",
        [
            *[
                (1, FIRST, 3, 3, 2, 4.0),
                (1, NEXT, 2, 1, 1, 3.0),
                (1, LAST, 1, 1, 1, 6.0),
            ],
            *[
                (4, FIRST, 2, 1, 1, 10.0),
                (4, NEXT, 1, 1, 1, 6.0),
                (4, LAST, 1, 1, 1, 6.0),
            ],
            *[
                (None, FIRST, 6, 3, 2, 4.0),
                (None, NEXT, 3, 1, 1, 4.0),
                (None, LAST, 2, 1, 1, 6.0),
            ],
            *[
                (1, None, 6, 5, 2, 4.2),
                (3, None, 1, 1, 1, 10.0),
                (4, None, 4, 3, 2, 22 / 3),
            ],
            *[(3, FIRST, 1, 1, 1, 10.0), (None, None, 11, 5, 2, 4.4)],
        ],
    ),
    breakdowns.top_pages_per_type: (
        "",
        [
            *[(*CATEGORY, 1, 1, 10.0, 10.0), (*PRODUCT, 1, 5, 21.0, 4.2)],
            *[(*A, 1, 2, 16.0, 8.0), (*B, 2, 2, 16.0, 8.0)],
        ],
    ),
    breakdowns.top_user_influence: (
        "",
        [(*PRODUCT, 2, 4.2, "ann", 13 / 21, 8 / 3), (*B, 2, 8.0, "ann", 10 / 16, 6.0)],
    ),
    breakdowns.attribution_models: (
        "",
        [
            *[(*CATEGORY, 10.0, 0.0, 2.5), (*PRODUCT, 8.0, 8.0, 10.5)],
            *[(*A, 0.0, 6.0, 5.5), (*B, 6.0, 10.0, 5.5)],
        ],
    ),
    partial(breakdowns.grace_sensitivity, graces=(0, 60, 61)): (
        "grace_s page_id n mean_value",
        [
            *[(0, "7", 3, 19 / 3), (60, "7", 5, 4.2), (61, "7", 6, 4.0)],
            *[(60, "1", 1, 10.0), (61, "1", 1, 10.0)],
            *((grace, offer, 2, 8.0) for grace in (0, 60, 61) for offer in "ab"),
        ],
    ),
    breakdowns.reload_rule_effect: (
        "reload_rule page_id views n mean_value",
        [
            *[("per_user", "1", 1, 1, 10.0), ("per_user", "7", 6, 5, 4.2)],
            *[("per_visit", "1", 2, 2, 9.5), ("per_visit", "7", 6, 5, 4.2)],
            *[("none", "1", 2, 2, 9.5), ("none", "7", 7, 5, 4.2)],
            *((rule, "a", 2, 2, 8.0) for rule in ("per_user", "per_visit", "none")),
            *((rule, "b", 2, 2, 8.0) for rule in ("per_user", "per_visit", "none")),
        ],
    ),
    robustness.repeated_click_effect: (
        "",
        [
            *[(*CATEGORY, 1, 10.0, 7.0, 0.3), (*PRODUCT, 5, 4.2, 3.6, 1 / 7)],
            *[(*A, 2, 8.0, 6.5, 3 / 16), (*B, 2, 8.0, 6.5, 3 / 16)],
        ],
    ),
    partial(robustness.crawler_visit_effect, max_views=3): (
        "",
        [
            *[(*CATEGORY, 1, 10.0, 1, None), (*PRODUCT, 5, 4.2, 1, 2.75)],
            *[(*A, 2, 8.0, 1, 6.0), (*B, 2, 8.0, 1, 6.0)],
        ],
    ),
    partial(robustness.winsorized_page_values, level=0.5): (
        "page_id ceiling winsorized_value winsorized_sd",
        [
            *[("1", 10.0, 10.0, None), ("7", 3.0, 2.2, sqrt(1.7))],
            *[("a", 8.0, 7.0, sqrt(2)), ("b", 8.0, 7.0, sqrt(2))],
        ],
    ),
    uncertainty.shrunk_page_values: (
        "page_id weight shrunk_value",
        [("1", 0.0, 10.0), ("7", 0.0, 4.2), ("a", 0.0, 8.0), ("b", 0.0, 8.0)],
    ),
    journeys.visit_summary: (
        "",
        [
            (1, "ann", FIRST, 4, 4, 3, 1, 10.0, *CATEGORY),
            (2, "ann", NEXT, 3, 2, 2, 0, 9.0, *PRODUCT),
            (3, "bob", FIRST, 1, 1, 0, 0, 0.0, *PRODUCT),
            (4, "bob", FIRST, 1, 1, 0, 1, 2.0, *PRODUCT),
            (5, "bob", FIRST, 0, 0, 1, 0, 3.0, None, None),
            (6, "bob", LAST, 2, 2, 1, 0, 6.0, *B),
            (7, "bob", FIRST, 0, 0, 0, 0, 0.0, None, None),
        ],
    ),
    journeys.landing_page_values: (
        "",
        [(*CATEGORY, 1, 0, 1, 10.0), (*PRODUCT, 3, 1, 2, 11 / 3), (*B, 1, 0, 1, 6.0)],
    ),
    journeys.page_transitions: (
        "",
        [
            *[(*CATEGORY, *PRODUCT, 1, 1.0, 10.0), (*PRODUCT, *A, 2, 1 / 3, 8.0)],
            *[
                (*A, *B, 1, 0.5, 10.0),
                (*A, *PRODUCT, 1, 0.5, 0.0),
                (*B, *PRODUCT, 1, 0.5, 6.0),
            ],
        ],
    ),
    partial(journeys.frequent_page_paths, min_path_visits=1): (
        "",
        [
            *[("3:1#1:7#4:a", 3, 1, 1, 10.0), ("1:7#4:a#4:b", 3, 1, 1, 10.0)],
            *[("3:1#1:7#4:a#4:b", 4, 1, 1, 10.0), ("1:7#4:a#1:7", 3, 1, 1, 0.0)],
        ],
    ),
    journeys.return_visit_values: (
        "",
        [
            *[(*CATEGORY, 1, 1, 1.0, 10.0, 15.0), (*PRODUCT, 5, 4, 0.75, 3.75, 8.75)],
            *[(*A, 2, 2, 0.5, 8.0, 7.5), (*B, 2, 1, 1.0, 10.0, 15.0)],
        ],
    ),
    journeys.time_to_click: (
        "",
        [
            *[(4, CPC, 4, 11.25, 2.5, 29.5), (4, CPA, 1, 30.0, 30.0, 30.0)],
            *[(1, CPC, 1, 0.0, 0.0, 0.0), (1, CPA, 1, 56.0, 56.0, 56.0)],
        ],
    ),
    journeys.visit_funnel: (
        "",
        [(FIRST, 3, 1, 1, 1, 1), (NEXT, 1, 0, 0, 0, 0), (LAST, 1, 0, 0, 0, 0)],
    ),
    audits.log_delivery_profile: (
        "",
        [
            *[("page_views", FIRST, 10, 1, 0, 0), ("page_views", NEXT, 4, 0, 0, 0)],
            *[("page_views", THIRD, 1, 0, 1, 2), ("page_views", LAST, 2, 0, 0, 0)],
            *[("cpc_clicks", FIRST, 6, 1, 0, 0), ("cpc_clicks", NEXT, 2, 0, 0, 0)],
            *[("cpc_clicks", LAST, 1, 0, 0, 0), ("cpa_clicks", FIRST, 2, 0, 0, 0)],
        ],
    ),
    audits.unclassified_sections: (
        "",
        [("search", 2, 2, 2, "/search"), ("", 1, 1, 1, "")],
    ),
    audits.heavy_users: (
        "",
        [("ann", 1, 10, 10 / 13, 8, 2, 55.0), ("bob", 2, 3, 3 / 13, 3, 5, 11.0)],
    ),
    coverage.view_lag_profile: (
        "",
        [
            *[(3, "31-60", 1, 0.5), (3, "over 300", 1, 0.5)],
            *[(1, "inside", 4, 0.8), (1, "1-10", 1, 0.2), (4, "inside", 4, 1.0)],
        ],
    ),
    coverage.revenue_reconciliation: (
        "",
        [
            *[
                (FIRST, CPC, "credited", 3, 6.0, 6.0),
                (FIRST, CPC, "outside_visits", 2, 36.0, 0.0),
            ],
            *[
                (FIRST, CPA, "credited", 2, 6.0, 6.0),
                (FIRST, CPC, "no_earlier_view", 1, 3.0, 3.0),
            ],
            *[
                (NEXT, CPC, "credited", 1, 6.0, 6.0),
                (NEXT, CPC, "no_earlier_view", 1, 3.0, 3.0),
            ],
            (LAST, CPC, "credited", 1, 6.0, 6.0),
        ],
    ),
    coverage.overlapping_visits: (
        "",
        [(3, 4, "bob", 61, 1), (3, 5, "bob", 50, 0), (4, 5, "bob", 60, 0)],
    ),
    coverage.merge_overlapping_visits: (
        "visit_id visit_start visit_duration members",
        [
            (1, 0, 100, 1),
            (2, DAY_S, 100, 1),
            (3, 0, 60, 2),
            (5, 60, 10, 1),
            (6, WEEK_S, 10, 1),
        ],
    ),
    coverage.recover_missing_visits: ("", [("ann", -1, 100, 1, 2, 36.0)]),
    # The checksum of "bob" is even, and that of "ann" is odd.
    partial(previews.sampled_page_values, one_in=2): (
        "",
        [(*PRODUCT, 8 / 3, 3, sqrt(28 / 3), 6), (*B, 6.0, 1, None, 2)],
    ),
}
TIME_COLUMNS = ("event_time", "visit_start", "visit_end", "first_time", "last_time")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since query planning dominates on small inputs."""
    site = write_logs(tmp_path_factory.mktemp("small"), LOGS)

    def run_job(job):
        df = job(spark, site).select(EXPECTED[job][0].split() or "*")
        time_offsets = {
            name: df[name] - NOON_EPOCH for name in TIME_COLUMNS if name in df.columns
        }
        return df.withColumns(time_offsets).collect()

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    selected_jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job][1])


def write_single_view_visits(output_dir, prices: dict[str, list[float]]) -> str:
    """Write one visit per price, each with a distinct user, one offer view and one CPC click."""
    clicks = [(page, price) for page in prices for price in prices[page]]
    logs = {"visits": [], "page_views": [], "cpc_clicks": []}
    for visit_id, (page, price) in enumerate(clicks):
        logs["visits"].append(visit(visit_id, f"u{visit_id}", 0, 9))
        logs["page_views"].append(view(f"u{visit_id}", 0, f"/offer/{page}"))
        logs["cpc_clicks"].append(cpc(f"u{visit_id}", 1, price))
    return write_logs(output_dir, logs)


def test_shrinkage_is_small_when_between_page_variance_is_high(spark, tmp_path):
    # The variance is 18 within pages and 63 between them, so the weight is 126 / (126 + 18).
    site = write_single_view_visits(tmp_path, {"a": [0, 20], "b": [40, 60]})
    assert_same_rows(
        uncertainty.shrunk_page_values(spark, site),
        [(*A, 2, 3.0, 9.0, 0.875, 3.75), (*B, 2, 15.0, 9.0, 0.875, 14.25)],
    )


def test_top_user_influence_avoids_precision_loss_and_breaks_ties_by_user_id(
    spark, tmp_path
):
    site = write_single_view_visits(tmp_path, {"a": [1, 1e15], "b": [10, 10]})
    influence_df = breakdowns.top_user_influence(spark, site).select(
        "top_user_id", "value_without"
    )
    assert_same_rows(influence_df, [("u1", 0.3), ("u2", 3.0)])
