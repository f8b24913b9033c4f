"""Tests for the executed physical plans, which determine how jobs scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth import Period, Settings, filesystem
from pageworth.operators import (
    attribution,
    bootstrap,
    layouts,
    lookups,
    paths,
    timeline,
    uplift,
    visits,
)
from pageworth.operators.clickstream import Cohort, clean_logs
from pageworth.operators.layouts import TimeSlices
from pageworth.plans import (
    audits,
    breakdowns,
    exports,
    maintenance,
    models,
    previews,
    reports,
)
from pageworth.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    shared_folder,
)
from pageworth.sources import lines
from pageworth.sources.logs import ALL_LOGS, read_logs
from tests.compare import assert_same_rows
from tests.made_up import NOON_EPOCH


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_file_scans(plan: str, log: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{log}.parquet" in line
    ]


def get_shuffle_keys(plan: str) -> list[str]:
    matches = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?|_other_", "", keys) for keys in matches)


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_each_log_is_shuffled_once_and_stays_in_the_jvm(spark, site):
    plan = get_executed_plan(reports.page_stats(spark, site))
    assert get_shuffle_keys(plan) == [
        "page_type, page_id",
        "user_id",
        "user_id",
        "user_id",
    ]
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)

    (views_scan,) = find_file_scans(plan, "page_views")
    assert (
        "EqualTo(status,200)" in views_scan
        and "GreaterThanOrEqual(day,2016-10-31)" in views_scan
    )
    assert "hour" not in views_scan
    assert not any("request#" in line for line in plan.splitlines() if "Sort [" in line)


@pytest.mark.parametrize("listed", [1000, 0], ids=["filtered", "joined"])
def test_hot_users_require_no_extra_scans(spark, site, monkeypatch, listed):
    monkeypatch.setattr(layouts, "MAX_BUCKETS_IN_FILTER", listed)
    plan = get_executed_plan(
        reports.page_stats(spark, site, Settings(max_user_rows=4000))
    )
    assert "user_id, time_slice" in get_shuffle_keys(plan)
    assert [len(find_file_scans(plan, log)) for log in ALL_LOGS] == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "step",
    [
        attribution.visit_values,
        attribution.touch_credits,
        timeline.visit_events,
        visits.summarize_visits,
        paths.moves,
        uplift.exposures,
    ],
    ids=lambda step: step.__name__,
)
def test_time_slice_passes_share_one_scan_per_log(spark, site, configure, step):
    configure({"spark.sql.adaptive.enabled": "false"})
    layout = TimeSlices(Period(), bursts=(NOON_EPOCH,), merge_copies=True)
    cohort = Cohort(*clean_logs(read_logs(spark, site), Settings()), Settings(), layout)
    plan = step(cohort)._jdf.queryExecution().executedPlan().toString()
    assert [len(find_file_scans(plan, log)) for log in ALL_LOGS] == [1, 1, 1, 1]


def test_drilldown_prunes_each_log_to_one_partition(spark, messy_site, tmp_path):
    maintenance.load_logs_by_day(spark, messy_site, str(tmp_path))
    plan = get_executed_plan(reports.visit_drilldown(spark, str(tmp_path)))
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)]", plan)
    assert len(partition_filters) == 4
    assert all(
        ">= 2016-11-20" in expr and "<= 2016-11-20" in expr
        for expr in partition_filters
    )


def test_frequent_pages_require_one_scan(spark, site, monkeypatch):
    plans = []

    def record_plan_and_materialize(rows: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(rows))
        return materialize(rows)

    monkeypatch.setattr(previews, "materialize", record_plan_and_materialize)
    record_plan_and_materialize(previews.approx_frequent_pages(spark, site))
    assert len(find_file_scans("\n".join(plans), "page_views")) == 1


@pytest.mark.parametrize("limit", [100_000, 4000], ids=["ordinary", "hot"])
def test_audit_classifies_each_url_once(spark, site, limit):
    views_df = read_logs(spark, site)["page_views"]
    plan = get_executed_plan(
        audits._rejected_rows("page_views", views_df, Settings(max_user_rows=limit))
    )
    assert sum("/collections/" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("job", [reports.page_value_report, models.markov_page_values])
def test_job_cleans_up_scratch_tables_except_its_result(spark, messy_site, job):
    tables_before = filesystem.find(spark, shared_folder(spark), "*/rows")
    job(spark, messy_site, settings=Settings(min_visits=3))
    assert (
        len(filesystem.find(spark, shared_folder(spark), "*/rows"))
        == len(tables_before) + 1
    )


def test_top_pages_are_limited_before_the_shuffle(spark, site):
    plan = get_executed_plan(breakdowns.top_pages_per_type(spark, site))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_precision_test_on_large_export_avoids_shuffle_and_python(
    spark, site, monkeypatch
):
    monkeypatch.setattr(lines, "SMALL_EXPORT_BYTES", 0)
    plan = get_executed_plan(exports.precision_test(spark, site))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_small_export_is_repartitioned_by_line_id(spark, site):
    assert get_shuffle_keys(get_executed_plan(exports.precision_test(spark, site))) == [
        "line_id"
    ]


def test_small_lookup_table_is_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        lookups.look_up(spark.range(99), materialize(spark.range(9)), ["id"])
    )
    assert "BroadcastHashJoin" in plan and get_shuffle_keys(plan) == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_table_lookup_spreads_hot_key_across_partitions(
    spark, configure, large_tables, how
):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 > 0, 0, nullif(id % 200, 7)) AS page", "id"
    )
    lookup_df = materialize(spark.range(150).selectExpr("id AS page", "id * 2 AS fact"))
    joined_df = lookups.look_up(skewed_df, lookup_df, ["page"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "page", how))

    partition_ids = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("page == 0")
        .task
    )
    assert partition_ids.value_counts().max() < len(partition_ids) / 4


def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(
    spark, configure, large_tables
):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(0, 9000, 1, 64).selectExpr("id DIV 9000 AS page")
    joined_df = lookups.look_up(
        duplicates_df, materialize(spark.range(9).toDF("page")), ["page"]
    )
    partition_ids = (
        joined_df.select(F.spark_partition_id().alias("task")).toPandas().task
    )
    assert len(partition_ids) == 9000 and partition_ids.value_counts().max() < 9000 / 4


def test_bootstrap_shuffles_values_once_by_block(spark):
    units_df = materialize(
        spark.range(20_000).selectExpr("0 AS page", "id", "1D AS value")
    )
    plan = get_executed_plan(
        bootstrap.replicate_means(units_df, ["page"], "id", "value")
    )
    assert "page, block" in get_shuffle_keys(plan)
    assert len(re.findall("FileScan.*value", plan)) == 1


def test_materialize_truncates_lineage_using_shared_folder(spark):
    (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file_path


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(1)).inputFiles()[0]

    existing_path = write_scratch_file()
    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file, write_scratch_file),
        ]
    assert not any(filesystem.exists(spark, path) for path in scoped_paths)
    assert all(
        filesystem.exists(spark, path) for path in (existing_path, write_scratch_file())
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
