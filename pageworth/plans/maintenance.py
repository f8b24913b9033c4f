"""Jobs that incrementally maintain stored tables.

Each job takes a `store`, the root directory of its tables. Jobs are idempotent and can resume after
an interruption without losing or duplicating rows. Without a store, a job starts in an empty
scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import DEFAULTS, Settings
from pageworth.functions.times import days_late
from pageworth.incremental.chain import StageChain
from pageworth.incremental.deliveries import Delivery
from pageworth.incremental.history import to_history_rows
from pageworth.incremental.stores import DailyPageStats, VisitValues, open_store
from pageworth.operators.kept_logs import refresh_cached_logs
from pageworth.operators.load_profile import RESOLUTION, LoadProfile, user_peaks
from pageworth.operators.lookups import look_up, prefilter_by_keys
from pageworth.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    scratch_scope,
    union_all,
)
from pageworth.sources.literals import literal_rows
from pageworth.sources.logs import (
    ALL_LOGS,
    EVENT_LOGS,
    Logs,
    conform_to_schema,
    is_catalog_location,
    log_path,
    read_logs,
    read_raw_log,
    user_column,
)
from pageworth.sources.sinks import replace_partitions
from pageworth.sources.tables import DELETED

# A visit value must change by more than this tolerance to be reported as an update.
CHANGE_THRESHOLD = 1e-6

_PUNCTUAL_STEP, _LATE_STEP = 0, 1


def load_logs_by_day(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    days: Sequence[date] = (),
    resolution: int = RESOLUTION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load raw logs as is into day-partitioned tables and return stored row and user counts.

    `store` can then be used as the log location of any other job. Only the partitions for the days
    found in `location`, restricted to `days` if given, are overwritten. Rows without a day are
    written to `store/undated`, partitioned by a checksum of their source file, so reloading a file
    overwrites only its own undated rows.

    The loaded days are also profiled as in `profile_logs`, so jobs on the store scan each log once.
    """
    store = store or scratch_folder(spark)
    profile = LoadProfile(spark, store, settings)
    if filesystem.join(store) == filesystem.join(location):
        raise ValueError(
            "the logs cannot be loaded into the folder that they are read from"
        )
    day = F.col("day").try_cast("date")

    def load_dated_rows(log: str, df: DataFrame) -> DataFrame:
        df = df.withColumn("day", day)
        dated_df = df.filter(F.col("day").isin(*days) if days else "day IS NOT NULL")
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        replace_partitions(
            dated_df.hint("rebalance", "day"), log_path(store, log), "day"
        )
        stored_df = spark.read.schema(df.schema).parquet(log_path(store, log))
        profile.refresh(log, conform_to_schema(stored_df, log, settings), resolution)
        user_id_expr = f"nullif(string({user_column(log)}), '') AS user_id"
        return stored_df.selectExpr(f"'{log}' AS log", "day", user_id_expr)

    @scratch_scope()
    def quarantine_undated_rows(log: str, df: DataFrame) -> None:
        row_hash = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).cast(
            "decimal(20)"
        )
        df = df.select(
            "*", F.input_file_name().alias("_file"), row_hash.alias("_content")
        )
        checksum = F.concat_ws("_", F.lit("rows"), F.count("*"), F.sum("_content"))
        checksums_df = materialize(df.groupBy("_file").agg(checksum.alias("_delivery")))
        undated_df = look_up(
            materialize(df.filter(day.isNull()).drop("_content")),
            checksums_df,
            ["_file"],
        )
        undated_path = log_path(filesystem.join(store, "undated"), log)
        replace_partitions(undated_df.drop("_file"), undated_path, "_delivery")

    readers = [partial(read_raw_log, spark, location, log) for log in ALL_LOGS]
    logs = dict(zip(ALL_LOGS, run_concurrently(spark, *readers)))
    tasks = [
        partial(fn, log, df)
        for fn in (load_dated_rows, quarantine_undated_rows)
        for log, df in logs.items()
    ]
    stored_dfs = run_concurrently(spark, *tasks)[: len(logs)]
    return (
        union_all(*stored_dfs)
        .groupBy("log", "day")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("user_id").alias("users")
        )
    )


def profile_logs(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    resolution: int = RESOLUTION,
    settings: Settings = DEFAULTS,
    site: str | None = None,
) -> DataFrame:
    """Refresh the load profile, reading only changed days, and return its exact entries.

    Jobs use the profile to detect skewed users without scanning the logs. They look for it in their
    log location, so either pass that as `store` or point their `profile` setting at the store.

    Returns a row wherever a user's `load` on one log and partition day is at least `resolution`,
    weighting an event as 1 and a visit as 100. `span` is `history` for the user's history on that
    day, `stray` for rows with timestamps over a week off, or `era`, `slice` or `second` for the
    time bucket beginning at `start`.
    """
    store = store or settings.profile or scratch_folder(spark)
    profile = LoadProfile(spark, location, replace(settings, profile=store))

    def refresh_profile(log: str, df: DataFrame) -> DataFrame:
        return profile.refresh(log, df, resolution).selectExpr(f"'{log}' AS log", "*")

    logs = read_logs(spark, location, settings=settings, site=site)
    profile_dfs = run_concurrently(
        spark, *(partial(refresh_profile, *item) for item in logs.items())
    )
    return union_all(*profile_dfs).filter("exact").drop("exact")


def busy_users(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    resolution: int = RESOLUTION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return users with a high-volume day in any log, to detect crawlers and tune `max_user_rows`.

    `load` is the sum of the user's daily loads from `profile_logs`. `slice_load` and `second_load`
    are the five-minute and one-second peaks, and `stray_load` comes from rows with bad timestamps.
    Each is null if below `resolution`. No logs are scanned if `store` holds an up-to-date profile.
    """
    return user_peaks(profile_logs(spark, location, store, resolution, settings))


def keep_cleaned_logs(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    site: str | None = None,
) -> DataFrame:
    """Cache the cleaned logs for downstream jobs, reading only changed days, and summarize them.

    Jobs whose `stages` setting points at `store` then start from classified views, priced clicks
    and cleaned visits. For day-partitioned logs, a cached day can be reused by any period.

    Returns one row per `log` and partition `day` in the period, with its timestamp range in epoch
    seconds. `revenue` is null except for clicks.
    """
    settings = replace(
        settings, stages=store or settings.stages or scratch_folder(spark)
    )
    logs = read_logs(spark, location, settings=settings, site=site)
    caches = refresh_cached_logs(logs, location, settings, site)
    cached_df = union_all(
        *(cache.rows().withColumn("log", F.lit(log)) for log, cache in caches.items())
    )
    time_expr = "coalesce(event_time, visit_start)"
    return cached_df.groupBy("log", "day").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"min({time_expr}) AS first_time"),
        F.expr(f"max({time_expr}) AS last_time"),
        F.expr("sum(price) AS revenue"),
    )


def keep_stages(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cache the visit values and page statistics for downstream jobs, and summarize them.

    Jobs whose `stages` setting points at `store` then skip reading the logs. The cache is
    invalidated by a change to a log file in the period or to a setting that affects the values;
    until then, nothing is recomputed. Run this before launching several jobs concurrently, or each
    will compute the stages itself.

    Returns one row per `stage` and page type. `page_visits` and `total_value` match across stages.
    """
    store = store or settings.stages or scratch_folder(spark)
    chain = StageChain(spark, location, replace(settings, stages=store))

    def summarize_stage(
        stage: str, df: DataFrame, visits_expr: str, value_col: str
    ) -> DataFrame:
        return df.groupBy(F.lit(stage).alias("stage"), "page_type").agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"sum({visits_expr}) AS page_visits"),
            F.expr(f"sum({visits_expr} * {value_col}) AS total_value"),
        )

    return union_all(
        summarize_stage("visit_values", chain.visit_values(), "1", "visit_value"),
        summarize_stage("page_stats", chain.page_stats(), "n", "mean_value"),
    )


def list_kept_stages(
    spark: SparkSession, location: str, store: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the cached outputs in a `stages` directory for cleanup, without reading any rows.

    Returns one row per `folder` written by a job, with its `stage` and `bytes`. `in_use` is true if
    jobs with these logs and settings would read it. The rest are stale, were left by an interrupted
    job, or belong to other logs or settings. Deleted directories are recomputed on demand, but do
    not delete one while a job is running.
    """
    attempts = StageChain(spark, location, replace(settings, stages=store)).attempts()
    rows = [
        (*attempt, filesystem.size_in_bytes(spark, attempt[1])) for attempt in attempts
    ]
    return literal_rows(
        spark, rows, "stage string, folder string, in_use boolean, bytes bigint"
    )


def refresh_page_values(
    spark: SparkSession,
    location: str,
    store: str,
    newest_day: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest logs up to `newest_day` into the table of page statistics per visit day.

    Only days not yet ingested are read. They can still update earlier days through late-arriving
    rows, visits spanning midnight and reloads; the result matches a full recomputation. A store's
    period is fixed by its first run, so choose one that covers all planned refreshes.
    """
    if newest_day > settings.period.last_day:
        raise ValueError(
            f"{newest_day} is after the period's end, {settings.period.last_day}"
        )
    stats = DailyPageStats(
        spark, open_store(spark, store, "daily_refresh", settings), settings
    )
    _ingest_days(
        stats, read_logs(spark, location, settings=settings), newest_day, settings
    )
    return stats.daily.read()


def daily_page_value_refresh(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    runs: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the daily page statistics once for each of the period's last `runs` days."""
    stats = DailyPageStats(
        spark, open_store(spark, store, "daily_refresh", settings), settings
    )
    logs = read_logs(spark, location, settings=settings)
    for days_back in reversed(range(runs)):
        newest_day = settings.period.last_event_day - timedelta(days=days_back)
        _ingest_days(stats, logs, newest_day, settings)
    return stats.daily.read()


def late_row_backfill(
    spark: SparkSession,
    location: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge late-arriving views and clicks into the stored visit values and return the changes.

    A new store is first initialized from the on-time rows. Each subsequent run ingests the rows
    added to `location` and returns only the resulting changes; with no new rows it is a no-op. For
    day-partitioned logs, it reads only partitions with changed files and those containing other
    rows for the same event days.

    A late view can also delete a value by turning a previously retained view into a reload.
    """
    store = open_store(spark, store, "backfill", settings)
    value_store = VisitValues(spark, store, settings)
    logs = read_logs(spark, location, settings=settings)
    baseline_step = max(value_store.table.steps(), default=_PUNCTUAL_STEP)
    with scratch_scope():
        delivery = Delivery(
            spark, store, logs, settings, plain_files=not is_catalog_location(location)
        )
        if value_store.history.rows.steps():
            _ingest_changes(value_store, logs, delivery.suspects(), settings)
        else:
            _ingest_late_rows_last(value_store, logs, settings)
        delivery.record()

    key_cols = list(value_store.key)
    new_steps = [step for step in value_store.table.steps() if step > baseline_step]
    old_df = value_store.table.read(baseline_step, value_store.table.parts(*new_steps))
    old_df = old_df.selectExpr(*key_cols, "visit_value AS old_value")
    new_df = value_store.table.changes(*new_steps).selectExpr(
        *key_cols, DELETED, f"if({DELETED}, NULL, visit_value) AS new_value"
    )
    change_expr = f"""CASE
        WHEN {DELETED} THEN if(old_value IS NULL, NULL, 'delete')
        WHEN old_value IS NULL THEN 'insert'
        WHEN abs(new_value - old_value) > {CHANGE_THRESHOLD} THEN 'update'
    END AS change"""
    joined_df = new_df.join(
        prefilter_by_keys(old_df, new_df, key_cols), key_cols, "left"
    )
    return joined_df.selectExpr(
        *key_cols, change_expr, "old_value", "new_value"
    ).filter("change IS NOT NULL")


def _ingest_late_rows_last(
    value_store: VisitValues, logs: Logs, settings: Settings
) -> None:
    is_late = days_late(F.col("day"), F.col("eventtime"), settings.source_tz) > 0
    on_time_logs = {**logs, **{log: logs[log].filter(~is_late) for log in EVENT_LOGS}}
    late_logs = {log: logs[log].filter(is_late) for log in EVENT_LOGS}
    value_store.take_in(to_history_rows(on_time_logs, settings), _PUNCTUAL_STEP)
    value_store.take_in(to_history_rows(late_logs, settings), _LATE_STEP)


def _ingest_changes(
    value_store: VisitValues, logs: Logs, candidates: Logs, settings: Settings
) -> None:
    value_store.catch_up()
    if not candidates:
        return
    candidates = {log: candidates.get(log, df.limit(0)) for log, df in logs.items()}
    new_df = materialize(
        value_store.history.not_taken_in(to_history_rows(candidates, settings))
    )
    if not new_df.isEmpty():
        value_store.take_in(new_df, value_store.history.rows.steps()[-1] + 1)


def _ingest_days(
    stats: DailyPageStats, logs: Logs, newest_day: date, settings: Settings
) -> None:
    """Ingest new days. Steps are numbered by their latest day and so act as the high-water mark."""
    step = newest_day.toordinal()
    ingested_steps = stats.history.rows.steps()
    if ingested_steps and step <= ingested_steps[-1]:
        stats.catch_up()
        return
    first_day = (
        date.fromordinal(ingested_steps[-1] + 1)
        if ingested_steps
        else settings.period.first_day
    )
    is_new = f"day BETWEEN DATE '{first_day}' AND DATE '{newest_day}'"
    new_logs = {log: df.filter(is_new) for log, df in logs.items()}
    stats.take_in(to_history_rows(new_logs, settings), step)
