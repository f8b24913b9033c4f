"""Tests for mining frequent paths that are long, cyclic or span segments of a long visit."""

import random

from pageworth import runtime
from pageworth.operators import routes
from pageworth.plans import journeys
from tests.compare import assert_matches_reference, collect_sorted_rows
from tests.made_up import cpc, view, visit, write_logs


def write_route_logs(output_dir, paths: list[str]) -> str:
    """Write one visit per path of single-letter offer IDs, with a click after every view."""
    logs = {"visits": [], "page_views": [], "cpc_clicks": []}
    for visit_id, path in enumerate(paths):
        user = f"user{visit_id}"
        logs["visits"].append(visit(visit_id, user, 0, 999))
        logs["page_views"] += [
            view(user, time, f"/offer/{page}") for time, page in enumerate(path)
        ]
        logs["cpc_clicks"] += [cpc(user, time, 10) for time in range(len(path))]
    return write_logs(output_dir, logs)


def test_finds_long_and_cyclic_paths_across_segments(
    spark, tmp_path, monkeypatch, large_tables
):
    monkeypatch.setattr(routes, "STRETCH_VIEWS", 3)
    rng = random.Random(3)
    noise = ["".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(12)]
    site = write_route_logs(
        tmp_path,
        [*noise, *(f"{prefix}{'xy' * 10}z" for prefix in noise[:3]), "xy" * 40],
    )
    paths_df = journeys.frequent_page_paths(spark, site)
    assert_matches_reference(paths_df, site, "frequent_page_paths")
    assert paths_df.selectExpr("max(length)").first()[0] >= 21


def test_minimum_support_is_not_rounded_down(spark, tmp_path):
    site = write_route_logs(tmp_path, ["abc"] * 4 + ["xyz"] * 3)
    assert collect_sorted_rows(
        journeys.frequent_page_paths(spark, site, one_visit_in=2)
    ) == [("4:a#4:b#4:c", 3, 4, 4, 3.0)]


def test_materialized_size_grows_at_most_quadratically_with_cyclic_visit_length(
    spark, monkeypatch
):
    original_store, sizes = runtime._store, []

    def store_and_measure(rows, folder):
        stored_df = original_store(rows, folder)
        sizes[-1] += stored_df.toArrow().nbytes
        return stored_df

    monkeypatch.setattr(runtime, "_store", store_and_measure)
    for length in (31, 62):
        sizes.append(0)
        views_df = spark.range(3 * length).selectExpr(
            f"id DIV {length} AS visit_id",
            "'user' AS user_id",
            f"id % {length} AS position",
            "repeat(string(position % 2), 50) AS page",
            "double(position) AS revenue",
        )
        pages = ["0" * 50, "1" * 50] * length
        assert collect_sorted_rows(
            routes.mine_frequent_routes(views_df, 3)
        ) == collect_sorted_rows(
            ("#".join(pages[start:end]), end - start, 3, 1, end - 1.0)
            for start in (0, 1)
            for end in range(start + 2, length + 1)
        )
    assert sizes[1] <= 4 * sizes[0]
