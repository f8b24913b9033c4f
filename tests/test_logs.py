"""Tests for reading, validating, loading and auditing the raw logs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from pageworth import Period, Precision, Resampling, Settings
from pageworth.plans import audits, maintenance, reports, stages
from pageworth.sources.logs import ALL_LOGS, LogSchemaError, read_log, read_logs
from pageworth.streaming.jobs import stream_hourly_revenue
from tests.compare import assert_matches_reference, collect_sorted_rows
from tests.made_up import DAY_S, NOON, NOON_EPOCH, cpc, view, write_logs


def copy_logs(spark, source: str, target, **transforms) -> str:
    for log, df in read_logs(spark, source).items():
        df.transform(transforms.get(log, lambda x: x)).write.parquet(
            f"{target}/{log}.parquet"
        )
    return str(target)


def test_rejects_log_with_missing_or_mistyped_column(spark, messy_site, tmp_path):
    def break_schema(rows):
        return rows.drop("filter").withColumn("price", F.col("price").cast("string"))

    invalid_path = copy_logs(
        spark, messy_site, tmp_path / "logs", cpc_clicks=break_schema
    )
    expected_error = (
        "cpc_clicks: column price is string, not double; column filter is missing"
    )
    for job in (
        reports.page_value_report,
        maintenance.load_logs_by_day,
        stream_hourly_revenue,
    ):
        with pytest.raises(LogSchemaError, match=expected_error):
            job(spark, invalid_path, str(tmp_path / "out"))
    assert not list((tmp_path / "out").rglob("part-*"))


def test_accepts_narrower_types_extra_columns_and_missing_hour(
    spark, messy_site, tmp_path
):
    location = copy_logs(
        spark,
        messy_site,
        tmp_path,
        page_views=lambda rows: rows.drop("hour").withColumn("browser", F.lit("any")),
        visits=lambda rows: rows.withColumn("duration", F.col("duration").cast("int")),
    )
    assert_matches_reference(
        stages.visit_timeline(spark, location), messy_site, "visit_timeline"
    )
    with pytest.raises(LogSchemaError, match="column hour is missing"):
        reports.hour_slice_page_stats(spark, location)


def as_text(rows):
    return rows.withColumns(
        {name: rows[name].cast("string") for name in ("eventtime", "day")}
    )


def test_converts_string_and_timezone_aware_timestamps(spark, messy_site, tmp_path):
    utc_timestamp = F.expr("timestamp(concat(eventtime, 'Z'))")
    location = copy_logs(
        spark,
        messy_site,
        tmp_path,
        page_views=lambda rows: as_text(rows).withColumn(
            "status", F.col("status").cast("int")
        ),
        cpc_clicks=as_text,
        cpa_clicks=lambda rows: rows.withColumn("eventtime", utc_timestamp),
    )
    wall_clock_settings = Settings(zoned_times="wall_clock")
    for job in (stages.visit_timeline, stream_hourly_revenue):
        result = job(spark, location, settings=wall_clock_settings)
        assert_matches_reference(result, messy_site, job.__name__)


def as_instants(rows):
    return rows.withColumn(
        "eventtime", F.expr("timestamp(concat(eventtime, '+03:00'))")
    )


def test_timestamps_in_dst_overlap_remain_distinct(spark, tmp_path):
    # Both instants are 01:30 in New York on the night daylight saving time ended.
    instants = [1_478_410_200, 1_478_413_800]
    clicks = [cpc("u", instant - NOON_EPOCH + 0.9, 10) for instant in instants]
    source = write_logs(tmp_path / "logs", {"cpc_clicks": clicks})
    location = copy_logs(spark, source, tmp_path / "copy", cpc_clicks=as_instants)
    priced_df = stages.priced_clicks(
        spark, location, Settings(source_tz="America/New_York")
    )
    assert collect_sorted_rows(priced_df.select("event_time")) == list(zip(instants))


def test_prices_decimal_amounts_and_drops_unparseable_timestamps(spark, tmp_path):
    def recast_columns(rows):
        # The second click's timestamp is deliberately corrupt.
        time = F.expr("if(price < 20, string(eventtime), 'yesterday')")
        return rows.withColumns(
            {"eventtime": time, "price": F.col("price").cast("decimal(9, 2)")}
        )

    source = write_logs(
        tmp_path / "logs", {"cpc_clicks": [cpc("u", 0, 12.5), cpc("u", 1, 30)]}
    )
    location = copy_logs(spark, source, tmp_path / "copy", cpc_clicks=recast_columns)
    assert collect_sorted_rows(stages.priced_clicks(spark, location)) == [
        ("cpc click", "u", NOON_EPOCH, 3.75)
    ]


def test_load_preserves_all_rows_and_supports_downstream_jobs(
    spark, messy_site, tmp_path
):
    maintenance.load_logs_by_day(spark, messy_site, str(tmp_path))
    maintenance.load_logs_by_day(spark, messy_site, str(tmp_path), days=[NOON.date()])
    for log in ALL_LOGS:
        loaded_df = read_log(spark, str(tmp_path), log)
        undated_df = spark.read.schema(loaded_df.schema).parquet(
            f"{tmp_path}/undated/{log}.parquet"
        )
        combined_df = loaded_df.union(undated_df.select(loaded_df.columns))
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            read_log(spark, messy_site, log).select(loaded_df.columns)
        )
    drilldown_df = reports.visit_drilldown(spark, str(tmp_path))
    assert_matches_reference(drilldown_df, messy_site, "visit_drilldown")


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    first_batch = [view("a", 0, "/")] * 2 + [
        view("b", DAY_S, "/"),
        view("c", 0, "/", day=None),
    ]
    second_batch = [view("", 0, "/"), view("d", 0, "/", day=None)]
    for name, views in {"first": first_batch, "second": second_batch}.items():
        batch_path = write_logs(tmp_path / name, {"page_views": views})
        summary_df = maintenance.load_logs_by_day(
            spark, batch_path, str(tmp_path / "store")
        )
    assert collect_sorted_rows(summary_df) == [
        ("page_views", date(2016, 11, 20), 1, 0),
        ("page_views", date(2016, 11, 21), 1, 1),
    ]
    undated_df = spark.read.parquet(
        str(tmp_path / "store" / "undated" / "page_views.parquet")
    )
    assert collect_sorted_rows(undated_df.select("user_id")) == [("c",), ("d",)]


def test_batches_from_same_directory_load_undated_rows_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")

    def load_and_get_undated_users():
        maintenance.load_logs_by_day(spark, str(landing_dir), output_dir)
        undated_df = spark.read.parquet(f"{output_dir}/undated/page_views.parquet")
        return sorted(row.user_id for row in undated_df.collect())

    undated_view = view("a", 0, "/", day=None)
    write_logs(landing_dir, {"page_views": [view("x", 0, "/"), undated_view]})
    assert load_and_get_undated_users() == ["a"]
    landing_dir.rename(tmp_path / "archive")
    write_logs(landing_dir, {"page_views": [view("x", DAY_S, "/"), undated_view]})
    assert load_and_get_undated_users() == ["a", "a"]
    write_logs(landing_dir, {"page_views": [view("b", 0, "/", day=None)] * 2})
    assert (
        load_and_get_undated_users()
        == load_and_get_undated_users()
        == ["a", "a", "b", "b"]
    )


def test_load_preserves_extra_columns_and_unparseable_values(spark, tmp_path):
    def corrupt_views(rows):
        # Every timestamp, and the second view's day, is deliberately corrupt.
        day = F.expr("if(user_id = 'a', string(day), 'soon')")
        return rows.withColumns(
            {"eventtime": F.lit("noon"), "day": day, "browser": F.lit("any")}
        )

    source = write_logs(
        tmp_path / "logs", {"page_views": [view("a", 0, "/"), view("b", 0, "/")]}
    )
    landing_dir = copy_logs(spark, source, tmp_path / "inbox", page_views=corrupt_views)
    maintenance.load_logs_by_day(spark, landing_dir, str(tmp_path / "store"))
    for folder, day in {"store": NOON.date(), "store/undated": "soon"}.items():
        stored_df = spark.read.parquet(f"{tmp_path}/{folder}/page_views.parquet")
        assert collect_sorted_rows(stored_df.select("eventtime", "day", "browser")) == [
            ("noon", day, "any")
        ]


def test_audit_writes_rejected_rows_unchanged(spark, messy_site, tmp_path):
    audit_df = audits.cleaning_audit(spark, messy_site, str(tmp_path))
    assert_matches_reference(audit_df, messy_site, "cleaning_audit")
    valid_counts = dict(
        audit_df.filter("outcome = 'kept'").select("log", "row_count").collect()
    )
    for log, df in read_logs(spark, messy_site).items():
        rejected_df = spark.read.parquet(str(tmp_path / "rejected" / log)).drop(
            "outcome"
        )
        remaining = Counter(collect_sorted_rows(df))
        remaining.subtract(collect_sorted_rows(rejected_df))
        assert min(remaining.values()) >= 0
        assert remaining.total() == valid_counts[log]


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (Period, {"first_day": date(2017, 1, 1)}),
        (Resampling, {"alpha": 1.0}),
        (Resampling, {"replicates": 0}),
        (Precision, {"percent": 0}),
        (Precision, {"cutoff": 5}),
    ],
)
def test_rejects_invalid_settings(kind, options):
    with pytest.raises(ValueError):
        kind(**options)
