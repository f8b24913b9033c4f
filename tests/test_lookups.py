"""Tests for joins to lookup tables that are too large to broadcast."""

import pytest

from pageworth.operators import lookups
from pageworth.runtime import materialize
from tests.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    return spark.range(10_000).selectExpr("nullif(id % 5000, 7) AS key", "id")


@pytest.fixture
def table(spark, large_tables):
    return materialize(
        spark.range(100).selectExpr("int(nullif(id * 50, 0)) AS key", "id AS fact")
    )


def test_large_table_prefilter_prunes_rows_without_losing_matches(rows, table):
    filtered_rows = collect_sorted_rows(lookups.prefilter_by_keys(rows, table, ["key"]))
    assert set(filtered_rows) >= set(
        collect_sorted_rows(rows.join(table, "key", "left_semi"))
    )
    assert len(filtered_rows) < 250


def test_joins_are_exact_despite_prefilter_false_positives(rows, table, monkeypatch):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 4)
    assert 1000 < lookups.prefilter_by_keys(rows, table, ["key"]).count() < 9000
    for join in (lookups.join_few, lookups.look_up_few):
        assert collect_sorted_rows(join(rows, table, ["key"])) == collect_sorted_rows(
            rows.join(table, "key")
        )


def test_anti_join_keeps_unmatched_rows_once_despite_false_positives(
    rows, table, monkeypatch
):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 4)
    unmatched_rows = collect_sorted_rows(lookups.anti_join(rows, table, ["key"]))
    assert (
        unmatched_rows == collect_sorted_rows(rows.join(table, "key", "left_anti"))
        and (None, 7) in unmatched_rows
    )
