"""Hot users are found and spread out, and the layout never changes a result."""

import pytest
from pyspark.sql import functions as F

from pageworth import Clickstream, Period, Settings
from pageworth.operators import hot_users, layouts, timeline
from pageworth.operators.attribution import visit_values
from pageworth.operators.layouts import TimeSlices, WholeHistories
from pageworth.operators.timeline import all_views, visit_events
from pageworth.plans import audits, breakdowns, coverage, journeys, models, stages
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import DAY_S, NOON, NOON_EPOCH, cpc, view, visit, write_logs

YEAR_S = 365 * DAY_S
LOW_ROW_LIMIT_SETTINGS = Settings(max_user_rows=500)
BACKGROUND_VIEWS = [view(f"user{number}", number, "/offer/a") for number in range(2000)]


@pytest.mark.parametrize(
    "crawler_times",
    [
        pytest.param(range(0, 30_000, 30), id="long history"),
        pytest.param([number % 100 for number in range(1000)], id="burst"),
        pytest.param([0] * 1000, id="copies"),
        pytest.param(range(-YEAR_S, -YEAR_S + 150_000, 30), id="wrong clock"),
        pytest.param(
            [9 * YEAR_S + number % 100 for number in range(1000)], id="stray burst"
        ),
    ],
)
def test_no_task_gets_more_of_a_crawler_than_the_limit(spark, tmp_path, crawler_times):
    crawler = [
        view("crawler", t, f"/offer/{t % 7}", day=NOON.date()) for t in crawler_times
    ]
    site = write_logs(tmp_path, {"page_views": BACKGROUND_VIEWS + crawler})
    clickstream = Clickstream.read(spark, site, LOW_ROW_LIMIT_SETTINGS, ["page_views"])
    assert len(clickstream.layout.hot) == 1

    groups = clickstream.per_user(all_views).groupBy("user_id", "time_slice")
    sizes = groups.agg(F.count("*").alias("rows"), F.sum("copies").alias("views"))
    largest, views = sizes.agg(F.max("rows"), F.sum("views")).first()
    assert largest <= 10
    assert views == len(BACKGROUND_VIEWS) + len(crawler)


@pytest.mark.parametrize("buckets_in_filter", [1000, 0], ids=["filtered", "joined"])
def test_one_users_bursts_do_not_cut_up_other_users(
    spark, tmp_path, monkeypatch, buckets_in_filter
):
    monkeypatch.setattr(layouts, "MAX_BUCKETS_IN_FILTER", buckets_in_filter)
    times = {
        "ordinary": [0, 1, 2000],
        "steady": range(0, 30_000, 30),
        "bursting": [number % 100 for number in range(1000)],
    }
    views = [view(user, time, "/offer/a") for user in times for time in times[user]]
    clickstream = Clickstream.read(
        spark, write_logs(tmp_path, {"page_views": views}), LOW_ROW_LIMIT_SETTINGS
    )
    users = clickstream.per_user(all_views).groupBy("user_id")
    assert collect_sorted_rows(
        users.agg(F.count("*"), F.count_distinct("time_slice"))
    ) == [
        ("bursting", 1000, 100),
        ("ordinary", 3, 1),
        ("steady", 1000, 100),
    ]


@pytest.mark.parametrize("buckets", [1, 4, 2**20])
def test_results_hold_however_crowded_the_buckets_are(
    spark, messy_site, monkeypatch, buckets
):
    monkeypatch.setattr(layouts, "USER_BUCKETS", buckets)
    monkeypatch.setattr(layouts, "MAX_BUCKETS_IN_FILTER", 0)
    clickstream = Clickstream.read(spark, messy_site, LOW_ROW_LIMIT_SETTINGS)
    assert len(clickstream.layout.hot) <= buckets
    assert_matches_reference(
        clickstream.per_user(visit_values), messy_site, "visit_page_values"
    )


def test_many_visits_make_a_user_hot(spark, tmp_path):
    site = write_logs(
        tmp_path, {"visits": [visit(i, "kiosk", i * 100, 50) for i in range(20)]}
    )
    assert isinstance(
        Clickstream.read(spark, site, LOW_ROW_LIMIT_SETTINGS).layout, TimeSlices
    )
    assert Clickstream.read(spark, site).layout == WholeHistories()


@pytest.mark.parametrize(
    "layout", [WholeHistories(), TimeSlices(Period(), (NOON_EPOCH,), merge_copies=True)]
)
def test_absurd_times_and_durations_are_still_joined(spark, tmp_path, layout):
    # The clocks and durations here are deliberately corrupt.
    years, filed = 3650 * DAY_S, Period().first_day
    logs = {
        "visits": [
            visit(1, "u", 0, 2**63 - 1),
            visit(2, "u", 0, 5, utc_start_time=-(2**63)),
        ],
        "page_views": [
            view("u", 0, "/offer/a"),
            view("u", years, "/offer/b", day=filed),
        ],
        "cpc_clicks": [cpc("u", years + 9, 10, day=filed), cpc("u", DAY_S, 20)],
    }
    clickstream = Clickstream.read(spark, write_logs(tmp_path, logs), layout=layout)
    values = clickstream.per_user(visit_values)
    assert_same_rows(values.select("page_id", "visit_value"), [("a", 9.0), ("b", 3.0)])


@pytest.mark.parametrize(
    "job",
    [
        stages.collapse_reloads,
        stages.visit_timeline,
        stages.visit_page_values,
        breakdowns.reload_rule_effect,
        breakdowns.attribution_models,
        journeys.visit_summary,
        coverage.revenue_reconciliation,
        coverage.merge_overlapping_visits,
        coverage.recover_missing_visits,
    ],
    ids=lambda job: job.__name__,
)
def test_sliced_crawler_beside_whole_histories(spark, messy_site, job):
    only_the_crawler = Settings(max_user_rows=5000)
    assert_matches_reference(
        job(spark, messy_site, only_the_crawler), messy_site, job.__name__
    )


def test_a_clock_that_wanders_over_decades_is_sliced_too(spark, tmp_path):
    times = range(YEAR_S, 31 * YEAR_S, YEAR_S // 100)
    views = [view("crawler", time, "/offer/a", day=NOON.date()) for time in times]
    clickstream = Clickstream.read(
        spark, write_logs(tmp_path, {"page_views": views}), LOW_ROW_LIMIT_SETTINGS
    )
    sizes = clickstream.per_user(all_views).groupBy("time_slice").count()
    assert tuple(sizes.agg(F.max("count"), F.sum("count")).first()) == (4, 3000)


def test_distinct_rows_of_one_second_are_parted(spark, tmp_path):
    logs = {
        "visits": [visit(1, "crawler", 0, 10)],
        "page_views": [
            view("crawler", 5, f"/offer/{number}") for number in range(3000)
        ],
        "cpc_clicks": [cpc("crawler", 5, price) for price in range(3000)],
    }
    site = write_logs(tmp_path, logs)
    clickstream = Clickstream.read(spark, site, LOW_ROW_LIMIT_SETTINGS)
    sizes = clickstream.per_user(visit_events).groupBy("time_slice").count()
    largest, events = sizes.agg(F.max("count"), F.sum("count")).first()
    assert largest <= LOW_ROW_LIMIT_SETTINGS.max_user_rows and events == 6000
    assert_matches_reference(
        clickstream.per_user(visit_values), site, "visit_page_values"
    )


@pytest.mark.parametrize(
    "job", [stages.previous_pages, audits.cleaning_audit], ids=lambda job: job.__name__
)
def test_requests_for_one_page_in_one_second_are_parted(
    spark, tmp_path, monkeypatch, job
):
    requests = [
        f"{path}?try={number}"
        for path in ("/offer/b", "/cart")
        for number in range(2000)
    ]
    views = [
        view("crawler", 5, request) for request in (*requests, "/offer/a", "/offer/c")
    ]
    views += [*views[:9], view("crawler", 4, "/offer/a")]
    site = write_logs(tmp_path, {"page_views": views})
    with_previous_page = timeline.with_previous_page
    largest = []

    def measured(cohort, placed, *arguments, **options):
        largest.append(
            placed.groupBy(*cohort.layout.keys).count().agg(F.max("count")).first()[0]
        )
        return with_previous_page(cohort, placed, *arguments, **options)

    monkeypatch.setattr(timeline, "with_previous_page", measured)
    assert_matches_reference(
        job(spark, site, settings=LOW_ROW_LIMIT_SETTINGS), site, job.__name__
    )
    assert max(largest) <= LOW_ROW_LIMIT_SETTINGS.max_user_rows


def test_pairs_of_simultaneous_visits_are_made_by_many_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    site = write_logs(
        tmp_path, {"visits": [visit(number, "u", 0, 9) for number in range(200)]}
    )
    pairs = coverage.overlapping_visits(spark, site, LOW_ROW_LIMIT_SETTINGS)
    tasks = pairs.select(F.spark_partition_id().alias("task")).toPandas().task
    assert len(tasks) == 200 * 199 // 2 and tasks.value_counts().max() < len(tasks) / 3


@pytest.mark.parametrize(
    "job",
    [
        stages.previous_pages,
        audits.cleaning_audit,
        breakdowns.attribution_models,
        journeys.page_transitions,
        journeys.visit_funnel,
        coverage.view_lag_profile,
        coverage.revenue_reconciliation,
        models.situational_page_uplift,
    ],
    ids=lambda job: job.__name__,
)
def test_parting_seconds_changes_no_result(spark, messy_site, monkeypatch, job):
    monkeypatch.setattr(hot_users, "_SAMPLED_PAGES_PER_PART", 2)
    monkeypatch.setattr(hot_users, "_parts_for", lambda load, settings: 5)
    parted = job(spark, messy_site, settings=Settings(max_user_rows=3))
    assert_same_rows(parted, job(spark, messy_site))
