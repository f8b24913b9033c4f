"""Tests for URL parsing and time expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pageworth import PageRule, Settings
from pageworth.functions.times import (
    add_seconds,
    days_late,
    epoch_seconds,
    local_date,
    round_down,
)
from pageworth.functions.urls import site_section
from pageworth.operators.cleaning import PAGE_KEYS, with_page
from pageworth.sources.literals import literal_rows
from tests.made_up import NOON, NOON_EPOCH

EXPECTED_PAGES = {
    "/product/42?x=1#top": (1, "42"),
    "/product--phone/42/reviews": (1, "42"),
    "/product/42/reviews/7": (1, "7"),
    "/product/007": (1, "007"),
    "/product/42?q=a b|%zz&next=/9": (1, "42"),
    "/product/42#/9?x": (1, "42"),
    "/product/abc": None,
    "/product/٤٢": None,
    "/catalog/7/list": (2, "7"),
    "/catalog/7/listing": (2, "7"),
    "/catalog/7/filters": (3, "7"),
    "/offer/aB-3": (4, "aB-3"),
    "/offer/": (4, ""),
    "/offer": None,
    "/collections/лето x": (5, "лето x"),
    "/brands/5/all": (6, "5/all"),
    "/articles/how%20to": (7, "how%20to"),
    "/Product/42": None,
    " /product/42": None,
    "/search?text=/product/42": None,
    "": None,
    None: None,
}


def evaluate(spark, expression, values, data_type):
    df = literal_rows(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def parse_pages(spark, requests, settings):
    requests_df = literal_rows(spark, list(zip(requests)), "request string")
    pages = with_page(requests_df, settings).select(*PAGE_KEYS).collect()
    return [None if page == (None, None) else page for page in pages]


def test_parses_page_type_and_id_from_requests(spark):
    assert (
        dict(zip(EXPECTED_PAGES, parse_pages(spark, EXPECTED_PAGES, Settings())))
        == EXPECTED_PAGES
    )


def test_page_rules_support_custom_regex_patterns(spark):
    rules = PageRule(1, "item", r"/items?/(\w+)"), PageRule(
        2, "help", r"/faq|/help/(\w+)"
    )
    paths = ["/item/a", "/items/b", "/help/c", "/faq", "/x/help/c"]
    actual = parse_pages(spark, paths, Settings(page_rules=rules))
    assert actual == [(1, "a"), (1, "b"), (2, "c"), (2, ""), None]


def test_site_section_returns_first_path_segment(spark):
    actual = evaluate(
        spark, site_section("x"), ["/a/b", "a/b", "//a", "/", ""], "string"
    )
    assert actual == ["a", "a", "", "", ""]


@pytest.mark.parametrize("zone", ["+03:00", "Europe/Moscow"])
def test_epoch_seconds_rounds_down_and_ignores_session_timezone(spark, zone):
    times = {
        "2016-11-20 12:00:00": NOON_EPOCH,
        "2016-11-20 12:00:00.999999": NOON_EPOCH,
        "2016-03-13 02:30:00": 1_457_825_400,  # Falls in the session time zone's DST gap
        "1970-01-01 02:59:59.5": -1,
        "not a time": None,
        None: None,
    }
    assert evaluate(spark, epoch_seconds(F.col("x"), zone), times, "string") == [
        *times.values()
    ]


def test_epoch_seconds_supports_negative_utc_offsets(spark):
    actual = evaluate(
        spark, epoch_seconds(F.col("x"), "-03:30"), ["1970-01-01"], "string"
    )
    assert actual == [12_600]


def test_local_date_rolls_over_at_local_midnight(spark):
    seconds = [NOON_EPOCH + 43_199, NOON_EPOCH + 43_200]
    actual = evaluate(spark, local_date(F.col("x"), "+03:00"), seconds, "bigint")
    assert actual == [date(2016, 11, 20), date(2016, 11, 21)]


def test_days_late_is_zero_unless_partition_date_is_after_event_date(spark):
    times = [datetime(2016, 11, 17, 23, 59), NOON, datetime(2016, 11, 22), None]
    lateness = days_late(F.lit(NOON.date()), F.col("x"), "+03:00")
    assert evaluate(spark, lateness, times, "timestamp_ntz") == [3, 0, 0, 0]


def test_time_arithmetic_handles_boundary_values(spark):
    assert evaluate(spark, round_down(F.col("x"), 60), [-1, 59, 60], "bigint") == [
        -60,
        0,
        60,
    ]
    sums = evaluate(
        spark, add_seconds(F.col("x"), F.lit(5)), [1, 2**63 - 2, None], "bigint"
    )
    assert sums == [6, 2**63 - 1, None]
