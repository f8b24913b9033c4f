"""Tests that incremental results match a full recompute, regardless of arrival order or crashes."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from pageworth import Period, Settings, filesystem
from pageworth.config import DEFAULTS
from pageworth.incremental import stores
from pageworth.incremental.history import to_history_rows
from pageworth.incremental.stores import HourlyRevenue, PageStats, VisitValues
from pageworth.operators.statistics import value_stats
from pageworth.plans import maintenance, stages
from pageworth.runtime import shared_folder
from pageworth.sources.logs import read_logs
from pageworth.sources.tables import StoredTable
from pageworth.streaming import jobs as streams
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import (
    DAY_S,
    NOON_EPOCH,
    cpa,
    cpc,
    make_edge_case_logs,
    view,
    visit,
    write_logs,
)
from tests.scans import log_scans


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Simulate a job failure right after the next successful write to a given table."""
    original_write = StoredTable.write
    failing_tables = set()

    def write_then_fail(table, step, df):
        original_write(table, step, df)
        if Path(table.path).name in failing_tables:
            failing_tables.clear()
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(StoredTable, "write", write_then_fail)
    return failing_tables.add


@pytest.fixture
def parts_read(monkeypatch):
    """Record the (span, bucket) directory names of scanned partitions, keyed by table."""
    original_scan = StoredTable._scan
    scanned = defaultdict(set)

    def scan_spy(table, folders):
        scanned[Path(table.path).name].update(
            tuple(path.split("/")[-2:]) for path in folders
        )
        return original_scan(table, folders)

    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    return scanned


def list_parquet_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


def test_ingest_compacts_batch_into_one_file_per_day(spark, tmp_path):
    for user in "abcd":
        views = [view(user, 0, "/offer/a"), view(user, DAY_S, "/offer/b")]
        source = write_logs(tmp_path / "inbox", {"page_views": views})
    streams.stream_view_ingest(spark, source, str(tmp_path / "store"))
    assert len(list_parquet_files(tmp_path / "store")) == 2


def test_stream_processes_new_files_until_stopped(spark, tmp_path):
    source = write_logs(tmp_path, {"cpc_clicks": [cpc("u", 0, 10)]})
    store = str(tmp_path / "store")

    def wait_for_step(step: int) -> None:
        deadline = time.monotonic() + 120
        while not future.done() and time.monotonic() < deadline:
            if step in HourlyRevenue(spark, store).table.steps():
                return
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = streams.TriggerConfig(every_s=1)
        future = pool.submit(
            streams.stream_hourly_revenue, spark, source, store, pace=trigger
        )
        wait_for_step(0)
        write_logs(tmp_path, {"cpc_clicks": [cpc("u", 9, 20)]})
        wait_for_step(1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result()) == [(NOON_EPOCH, "cpc click", 2, 9.0)]
    with pytest.raises(ValueError, match="another job"):
        streams.stream_sessions(spark, source, store)


def test_late_view_merges_two_sessions(spark, tmp_path):
    def sessionize(*times):
        source = write_logs(
            tmp_path, {"page_views": [view("u", t, "/offer/a") for t in times]}
        )
        sessions_df = streams.stream_sessions(spark, source, str(tmp_path / "store"))
        return sorted(
            (row.first_time - NOON_EPOCH, row.views) for row in sessions_df.collect()
        )

    scratch_paths = filesystem.find(spark, shared_folder(spark), "*")
    assert sessionize(0, 3600, 5401) == [(0, 1), (3600, 1), (5401, 1)]
    assert sessionize(1800) == [(0, 3), (5401, 1)]
    assert filesystem.find(spark, shared_folder(spark), "*") == scratch_paths


def test_views_arriving_weeks_late_remove_and_restore_page(spark, tmp_path):
    stats = PageStats(spark, str(tmp_path / "store"))

    def ingest_and_read(step: int, **logs):
        batch = read_logs(spark, write_logs(tmp_path / str(step), logs))
        stats.take_in(to_history_rows(batch, DEFAULTS), step)
        return collect_sorted_rows(stats.pages.read().select("page_id", "mean_value"))

    initial_logs = {"visits": [visit(1, "u", 0, 60)], "cpc_clicks": [cpc("u", 9, 10)]}
    assert ingest_and_read(
        0, page_views=[view("u", 0, "/offer/a")], **initial_logs
    ) == [("a", 3.0)]
    assert ingest_and_read(1, page_views=[view("u", -19 * DAY_S, "/offer/a")]) == []
    assert ingest_and_read(2, cpc_clicks=[cpc("u", 9, 10)]) == []
    assert ingest_and_read(3) == []
    assert ingest_and_read(4, page_views=[view("u", -9 * DAY_S, "/offer/b")]) == [
        ("a", 6.0)
    ]


def test_step_recomputes_only_recent_visits_of_affected_users(spark, tmp_path):
    starts = [(user, -days * DAY_S) for user in ("u", "other") for days in range(10)]
    initial_logs = {
        "visits": [visit(i, user, start, 60) for i, (user, start) in enumerate(starts)],
        "page_views": [view(user, start, f"/offer/{start}") for user, start in starts],
    }
    history = VisitValues(spark, str(tmp_path / "store")).history
    for step, logs in enumerate([initial_logs, {"cpc_clicks": [cpc("u", 5, 10)]}]):
        batch = read_logs(spark, write_logs(tmp_path / str(step), logs))
        history.rows.write(step, to_history_rows(batch, DEFAULTS))
        history.add_to_index(step)
    affected = history.affected_by(1).clickstream
    assert collect_sorted_rows(affected.visits.select("visit_id")) == [(0,)]
    assert collect_sorted_rows(affected.views.select("user_id", "page_id")) == [
        ("u", "-86400"),
        ("u", "0"),
    ]


def test_daily_refresh_matches_full_recompute(spark, tmp_path, stop_after_writing):
    logs = make_edge_case_logs(seed=12)
    store = tmp_path / "store"
    source = write_logs(tmp_path / "logs", logs)

    def refresh(day: date, location: str = source):
        return maintenance.refresh_page_values(spark, location, str(store), day)

    day = date(2016, 11, 20)
    as_of_settings = replace(
        DEFAULTS, period=Period(last_event_day=day, last_visit_day=day)
    )
    values_df = stages.visit_page_values(spark, source, as_of_settings)
    assert_same_rows(
        refresh(day), value_stats(values_df, ["day", "page_type", "page_id"])
    )

    # Ingested days are never re-read, so they can be omitted from the source for later runs.
    later = {
        log: [row for row in rows if (row["day"] or day) > day]
        for log, rows in logs.items()
    }
    later_source = write_logs(tmp_path / "rest", later)
    stop_after_writing("rows")
    with pytest.raises(RuntimeError, match="stopped for the test"):
        refresh(date(2016, 12, 1), later_source)
    assert_matches_reference(
        refresh(date(2016, 12, 2), later_source), source, "daily_page_value_refresh"
    )

    files_before = list_parquet_files(store)
    assert_matches_reference(
        refresh(date(2016, 12, 1)), source, "daily_page_value_refresh"
    )
    assert list_parquet_files(store) == files_before
    with pytest.raises(ValueError, match="was built with another"):
        maintenance.refresh_page_values(
            spark, source, str(store), day, Settings(view_grace_s=0)
        )
    with pytest.raises(ValueError, match="after the period's end"):
        refresh(date(2016, 12, 3))


def test_backfill_is_complete_and_idempotent(spark, messy_site, tmp_path, large_tables):
    changes = collect_sorted_rows(
        maintenance.late_row_backfill(spark, messy_site, str(tmp_path))
    )
    assert {row[3] for row in changes} == {"insert", "update", "delete"}
    stored_df = VisitValues(spark, str(tmp_path)).table.read()
    assert_matches_reference(stored_df, messy_site, "visit_page_values")

    files_before = list_parquet_files(tmp_path)
    assert (
        collect_sorted_rows(
            maintenance.late_row_backfill(spark, messy_site, str(tmp_path))
        )
        == []
    )
    assert list_parquet_files(tmp_path) == files_before


def test_backfill_ingests_each_batch_and_reports_its_changes(
    spark, tmp_path, stop_after_writing
):
    source = tmp_path / "inbox"
    store = str(tmp_path / "store")

    def backfill(**batch):
        changes_df = maintenance.late_row_backfill(
            spark, write_logs(source, batch), store
        )
        stored_df = stages.visit_page_values(spark, store)
        assert_matches_reference(stored_df, source, "visit_page_values")
        return collect_sorted_rows(changes_df.drop("visit_id", "page_type"))

    late = {"day": date(2016, 11, 22)}
    initial_logs = {
        "visits": [visit(1, "u", 0, 60)],
        "page_views": [view("u", 0, "/offer/a")],
    }
    assert backfill(cpc_clicks=[cpc("u", 9, 20, **late)], **initial_logs) == [
        ("a", "update", 0.0, 6.0)
    ]
    assert backfill(cpc_clicks=[cpc("u", 9, 20, **late)]) == [
        ("a", "update", 6.0, 12.0)
    ]
    stop_after_writing("rows")
    with pytest.raises(RuntimeError, match="stopped for the test"):
        backfill(page_views=[view("u", 5, "/offer/b", **late)])
    assert backfill(page_views=[view("u", -999, "/offer/a", **late)]) == [
        ("a", "delete", 12.0, None),
        ("b", "insert", None, 12.0),
    ]


def test_single_user_batch_prunes_partitions_and_recomputes_only_affected_pages(
    spark, tmp_path, monkeypatch
):
    settings = Settings(store_days=1)
    starts = [(f"user{i}", -days * DAY_S) for i in range(20) for days in range(3)]
    initial_logs = {
        "visits": [visit(i, user, start, 60) for i, (user, start) in enumerate(starts)],
        "page_views": [
            view(user, start, f"/offer/{user}@{start}") for user, start in starts
        ],
    }
    stats = PageStats(spark, str(tmp_path / "store"), settings)

    def ingest(step, logs):
        batch = read_logs(spark, write_logs(tmp_path / str(step), logs))
        stats.take_in(to_history_rows(batch, settings), step)

    ingest(0, initial_logs)
    assert len(stats.history.rows.parts()) == len(stats.table.parts()) == 3 * 4

    original_scan = StoredTable._scan
    scanned = defaultdict(set)
    recomputed = []

    def scan_spy(table, folders):
        scanned[Path(table.path).name].update(
            tuple(path.split("/")[-2:]) for path in folders
        )
        return original_scan(table, folders)

    def value_stats_spy(values_df, keys):
        recomputed.extend(collect_sorted_rows(values_df.select("page_id")))
        return value_stats(values_df, keys)

    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    monkeypatch.setattr(stores, "value_stats", value_stats_spy)
    ingest(1, {"cpc_clicks": [cpc("user7", 5, 10)]})
    assert [len(scanned[name]) for name in ("rows", "index", "page_stats")] == [1, 1, 1]
    assert len({day for day, _ in scanned["visit_values"]}) == 1
    assert len({bucket for _, bucket in scanned["daily_page_stats"]}) == 1
    assert recomputed == [("user7@0",)]
    assert (
        collect_sorted_rows(
            stats.pages.read().filter("mean_value > 0").select("page_id")
        )
        == recomputed
    )


def test_batch_spanning_all_buckets_prunes_old_index_partitions(
    spark, tmp_path, parts_read
):
    settings = Settings(store_days=1)
    source = tmp_path / "inbox"
    store = VisitValues(spark, str(tmp_path / "store"), settings)
    users = [f"user{i}" for i in range(20)]

    def ingest(step, days_back, page_id_fn):
        starts = [
            (i, user, -days * DAY_S)
            for i, user in enumerate(users)
            for days in days_back
        ]
        logs = {
            "visits": [visit(start + i, user, start, 60) for i, user, start in starts],
            "page_views": [
                view(user, time, f"/offer/{page_id_fn(i)}") for i, user, time in starts
            ],
        }
        batch = read_logs(spark, write_logs(tmp_path / str(step), logs))
        parts_read.clear()
        store.take_in(to_history_rows(batch, settings), step)
        assert_matches_reference(
            store.table.read(), write_logs(source, logs), "visit_page_values"
        )
        return sorted(
            {int(span.removeprefix("_span=")) for span, _ in parts_read["index"]}
        )

    ingest(0, [19, 15, 11], lambda i: 0)
    assert ingest(1, [0], lambda i: i % 2) == [20]
    assert len(parts_read["index"]) == 4
    assert ingest(2, [5], lambda i: i % 3) == [15, 20]
    assert ingest(3, [2], lambda i: i % 4) == [18, 20]


def test_subsequent_backfill_reads_only_changed_days(spark, tmp_path, parts_read):
    source = str(tmp_path / "logs")
    settings = Settings(store_days=1)

    def backfill(name, batch):
        batch_dfs = read_logs(spark, write_logs(tmp_path / name, batch), list(batch))
        for log, df in batch_dfs.items():
            df.write.mode("append").partitionBy("day").parquet(
                f"{source}/{log}.parquet"
            )
        parts_read.clear()
        with log_scans() as scans:
            changes_df = maintenance.late_row_backfill(
                spark, source, str(tmp_path / "store"), settings
            )
        return collect_sorted_rows(
            changes_df.select("visit_id", "old_value", "new_value")
        ), set(scans)

    starts = [-days * DAY_S for days in range(8)]
    initial_logs = {
        "visits": [visit(days, "u", start, 60) for days, start in enumerate(starts)],
        "page_views": [view("u", start, f"/offer/{start}") for start in starts],
        "cpc_clicks": [cpc("u", start, 10) for start in starts],
        "cpa_clicks": [cpa("other", 0, 10)],
    }
    backfill("month", initial_logs)
    late_duplicate = {"cpc_clicks": [cpc("u", starts[3], 10, day=date(2016, 11, 22))]}
    expected_scans = {("cpc_clicks", "2016-11-17"), ("cpc_clicks", "2016-11-22")}
    assert backfill("copy", late_duplicate) == ([(3, 3.0, 6.0)], expected_scans)
    # The user's history is recomputed starting from the new row's event time.
    assert min(parts_read["rows"] | parts_read["index"])[0] == "_span=17"
    assert backfill("nothing", {}) == ([], set()) and not parts_read["rows"]

    history = VisitValues(spark, str(tmp_path / "store"), settings).history
    replayed_df = to_history_rows(read_logs(spark, str(tmp_path / "copy")), settings)
    assert history.not_taken_in(replayed_df).isEmpty()
    assert [span for span, _ in parts_read["rows"]] == ["_span=17"]


def test_backfill_detects_file_overwritten_in_place(spark, tmp_path):
    initial_logs = {
        "visits": [visit(1, "u", 0, 60)],
        "page_views": [view("u", 0, "/offer/a")],
    }
    source = write_logs(tmp_path / "inbox", initial_logs)
    store = str(tmp_path / "store")
    maintenance.late_row_backfill(spark, source, store)
    new_source = write_logs(tmp_path / "other", {"cpc_clicks": [cpc("u", 9, 10)]})
    (old,), (new,) = (
        list_parquet_files(Path(root, "cpc_clicks.parquet"))
        for root in (source, new_source)
    )
    old.write_bytes(new.read_bytes())
    assert collect_sorted_rows(
        maintenance.late_row_backfill(spark, source, store).select("new_value")
    ) == [(3,)]


def test_initial_load_writes_without_extra_shuffles(
    spark, messy_site, tmp_path, monkeypatch
):
    settings = Settings(max_user_rows=500)
    original_write = DataFrameWriter.parquet
    rebalanced = {}

    def write_spy(writer, path, **options):
        plan = writer._df._jdf.queryExecution().analyzed().toString()
        rebalanced[Path(path).parent.name] = "RebalancePartitions" in plan
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    store = VisitValues(spark, str(tmp_path), settings)
    store.take_in(to_history_rows(read_logs(spark, messy_site), settings), 0)
    assert not any(
        rebalanced[name] for name in ("rows", "index", "last_views", "visit_values")
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
    assert_matches_reference(store.table.read(), messy_site, "visit_page_values")
