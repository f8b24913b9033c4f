"""Tests for stored load profiles: avoiding extra scans, detecting skew and invalidation."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from pageworth import Clickstream, Settings, filesystem
from pageworth.cli import main
from pageworth.config import Period
from pageworth.operators import load_profile
from pageworth.operators.layouts import WholeHistories
from pageworth.operators.load_profile import LoadProfile
from pageworth.plans import maintenance
from pageworth.sources.logs import ALL_LOGS, read_log
from tests.compare import assert_matches_reference, collect_sorted_rows
from tests.made_up import (
    DAY_S,
    cpc,
    date_at_offset,
    make_edge_case_logs,
    view,
    visit,
    write_logs,
)
from tests.scans import log_scans

LOW_ROW_LIMIT_SETTINGS = Settings(max_user_rows=300)


@pytest.fixture(scope="module")
def store(spark, messy_site, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("loaded"))
    maintenance.load_logs_by_day(spark, messy_site, store_dir, resolution=10)
    return store_dir


def get_layout_and_scans(spark, location, settings=LOW_ROW_LIMIT_SETTINGS):
    with log_scans() as scans:
        return Clickstream.read(spark, location, settings).layout, scans


def test_profile_detects_same_skew_as_full_count(spark, tmp_path):
    today = {"day": date_at_offset(0)}
    years_ago = -900 * DAY_S
    logs = {
        "page_views": [
            *(view("steady", 500 * i, "/offer/a") for i in range(-900, 900)),
            *(view("bursting", i % 200, "/offer/a") for i in range(1200)),
            *(view("piling", 3600, f"/offer/{i % 9}") for i in range(1000)),
            *(view(f"user{i}", i, "/offer/a") for i in range(500)),
            *(view("too early", -30 * DAY_S, "/offer/a") for _ in range(400)),
        ],
        "cpc_clicks": [
            cpc("astray", years_ago + 9 * i, 1, **today) for i in range(1100)
        ],
        "visits": [visit(i, "returning", 4000 * i, 60) for i in range(12)],
    }
    source = write_logs(tmp_path, logs)
    expected, _ = get_layout_and_scans(spark, source)
    maintenance.profile_logs(spark, source, source, resolution=30)
    actual, _ = get_layout_and_scans(spark, source)
    assert len(actual.hot) == 5 and actual.piles == expected.piles is not None
    for field in ("hot", "bursts", "bursting", "stray_times", "busy_eras"):
        assert set(getattr(actual, field)) == set(getattr(expected, field)) != set()

    assert_matches_reference(
        maintenance.profile_logs(spark, source, source), source, "profile_logs"
    )
    with log_scans() as scans:
        users_df = maintenance.busy_users(spark, source, source)
        peaks = users_df.select(
            "user_id", "slice_load", "second_load", "stray_load"
        ).collect()
    assert not scans and collect_sorted_rows(peaks) == [
        ("astray", None, None, 1100),
        ("bursting", 1200, None, None),
        ("piling", 1000, 1000, None),
        ("returning", None, None, None),
    ]
    assert_matches_reference(users_df, source, "busy_users")


def test_sampled_profile_detects_hot_user_with_low_daily_volume(
    spark, tmp_path, large_tables
):
    days = range(-18 * DAY_S, 12 * DAY_S, DAY_S)
    views = [view("regular", day + i, "/offer/a") for day in days for i in range(25)]
    views += [view(f"user{i}", day, "/offer/a") for day in days for i in range(300)]
    source = write_logs(tmp_path, {"page_views": views})
    views_df = read_log(spark, source, "page_views")
    profile_df = LoadProfile(spark, source).refresh(
        "page_views", views_df, resolution=30
    )
    count, exact, load = profile_df.selectExpr(
        "count(*)", "count_if(exact)", "sum(load)"
    ).first()
    assert (
        count < len(views) / 25
        and not exact
        and load == pytest.approx(len(views), rel=0.15)
    )
    layout, scans = get_layout_and_scans(spark, source)
    assert len(layout.hot) == 1 and ("page_views", None) not in scans


def test_only_changed_days_are_resampled_and_reprofiled(spark, store, tmp_path):
    store_copy = str(shutil.copytree(store, tmp_path / "copy of logs"))
    new_views = [view("newcomer", i, f"/offer/{i % 2}") for i in range(3500)]
    new_df = read_log(
        spark, write_logs(tmp_path / "new", {"page_views": new_views}), "page_views"
    )
    new_df.write.mode("append").partitionBy("day").parquet(
        f"{store_copy}/page_views.parquet"
    )
    changed_partitions = {("page_views", "2016-11-20")}
    settings = Settings(max_user_rows=3000)

    layout, scans = get_layout_and_scans(spark, store_copy, settings)
    assert len(layout.hot) == 2 and set(scans) == changed_partitions
    with log_scans() as scans:
        assert (
            main(
                [
                    "profile_logs",
                    store_copy,
                    "--store",
                    store_copy,
                    "--resolution",
                    "10",
                ]
            )
            == 0
        )
    assert set(scans) == changed_partitions
    layout, scans = get_layout_and_scans(spark, store_copy, settings)
    assert len(layout.hot) == 2 and not scans


@pytest.mark.parametrize(
    ("day", "folders"), [(date(2016, 11, 20), 4), (date(2015, 1, 1), 0)]
)
def test_job_lists_files_only_for_days_in_period(
    spark, store, monkeypatch, day, folders
):
    listed_days = []
    original_sizes_and_times = filesystem.sizes_and_times

    def listing_spy(session, folder):
        listed_days.append(folder.rsplit("=", 1)[1])
        return original_sizes_and_times(session, folder)

    monkeypatch.setattr(filesystem, "sizes_and_times", listing_spy)
    _, scans = get_layout_and_scans(
        spark, store, replace(LOW_ROW_LIMIT_SETTINGS, period=Period.single_day(day))
    )
    assert listed_days == [str(day)] * folders and not scans


def test_reloaded_day_is_not_double_counted(spark, store, tmp_path):
    store_copy = str(shutil.copytree(store, tmp_path / "copy"))
    day = date(2016, 11, 20)
    source = write_logs(tmp_path / "new", make_edge_case_logs(seed=9))
    maintenance.load_logs_by_day(spark, source, store_copy, [day], resolution=10)
    with log_scans() as scans:
        stored_df = maintenance.profile_logs(
            spark, store_copy, store_copy, resolution=10
        )
    assert not scans
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        maintenance.profile_logs(spark, store_copy, resolution=10)
    )


def test_profile_is_ignored_when_too_coarse_or_timezone_differs(spark, store):
    for settings in (Settings(max_user_rows=99), Settings(source_tz="Asia/Tokyo")):
        with log_scans() as scans:
            Clickstream.read(spark, store, settings, ["visits"])
        assert ("visits", "2016-11-20") in scans


def test_catalog_tables_use_externally_stored_profile(spark, messy_site, tmp_path):
    for log in ALL_LOGS:
        spark.read.parquet(f"{messy_site}/{log}.parquet").createOrReplaceGlobalTempView(
            log
        )
    location = "catalog:global_temp"
    settings = Settings(profile=str(tmp_path))
    maintenance.profile_logs(spark, location, settings=settings)
    assert get_layout_and_scans(spark, location, settings) == (WholeHistories(), {})
    assert not Path(messy_site, load_profile.FOLDER).exists()
