"""Schemas and readers for the four raw logs.

A log location is a directory containing `page_views.parquet`, `cpc_clicks.parquet`,
`cpa_clicks.parquet` and `visits.parquet`. Each may be a single file, a directory of files or a
directory partitioned by `day`. The location `catalog:<database>` refers to tables or views with
those four names in a database of the session catalog, in any format. Logs for an additional `site`
may be stored in the same location with the prefix `<site>_`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pageworth import filesystem
from pageworth.config import DEFAULTS, Period, Settings
from pageworth.runtime import run_concurrently

Logs = Mapping[str, DataFrame]

LOG_COLUMNS = {
    "page_views": {
        "eventtime": "timestamp_ntz",
        "request": "string",
        "user_id": "string",
        "status": "string",
        "day": "date",
        "hour": "int",
    },
    "cpc_clicks": {
        "eventtime": "timestamp_ntz",
        "cookie": "string",
        "price": "double",
        "filter": "int",
        "state": "int",
        "day": "date",
    },
    "cpa_clicks": {
        "eventtime": "timestamp_ntz",
        "cookie": "string",
        "offer_price": "double",
        "fee": "double",
        "filter": "int",
        "state": "int",
        "type_id": "int",
        "day": "date",
    },
    "visits": {
        "visit_id": "bigint",
        "utc_start_time": "bigint",
        "duration": "bigint",
        "user_id": "string",
        "day": "date",
    },
}

CLICK_LOGS = ("cpc_clicks", "cpa_clicks")
EVENT_LOGS = ("page_views", *CLICK_LOGS)
ALL_LOGS = (*EVENT_LOGS, "visits")

CATALOG_PREFIX = "catalog:"

# Maps each declared type to the narrower source types that can be widened to it.
_WIDENABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}
# Maps each declared type to the source types that can be cast to it. Failed casts produce null.
_CONVERTIBLE_TYPES = {
    "timestamp_ntz": {"string", "timestamp"},
    "date": {"string"},
    "string": {"smallint", "int", "bigint"},
    "double": {"bigint", "decimal"},
}


class LogSchemaError(ValueError):
    """Raised when a log column is missing or its type is incompatible with the declared schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def user_column(log: str) -> str:
    """Return the name of the column in `log` that contains the visitor's cookie."""
    return "cookie" if log in CLICK_LOGS else "user_id"


def is_catalog_location(location: str) -> bool:
    return str(location).startswith(CATALOG_PREFIX)


def log_path(location: str, log: str) -> str:
    return filesystem.join(location, f"{log}.parquet")


def check_schema(
    log: str, source_schema: StructType, optional: Collection[str] = ()
) -> None:
    """Validate a log's source schema, raising a `LogSchemaError` that lists all mismatches.

    With an explicit read schema, a missing column would silently read as null, so a click log
    without its fraud flag would appear fraud-free.
    """
    source_types = _type_names(source_schema)
    errors = []
    for name, declared_type in LOG_COLUMNS[log].items():
        accepted_types = {
            declared_type,
            *_WIDENABLE_TYPES.get(declared_type, ()),
            *_CONVERTIBLE_TYPES.get(declared_type, ()),
        }
        if name not in source_types:
            if name not in optional:
                errors.append(f"column {name} is missing")
        elif source_types[name] not in accepted_types:
            errors.append(f"column {name} is {source_types[name]}, not {declared_type}")
    if errors:
        raise LogSchemaError(f"log {log}: {'; '.join(errors)}")


def read_log(
    spark: SparkSession,
    location: str,
    log: str,
    settings: Settings | None = None,
    site: str | None = None,
) -> DataFrame:
    """Read a full log, validate its source schema and conform it to the declared schema.

    If `settings` is given and has no hour filter, the `hour` column is optional.
    """
    optional = ["hour"] if settings is not None and settings.hour is None else []
    name = f"{site}_{log}" if site else log
    if is_catalog_location(location):
        df = spark.table(_table_name(location, name))
        check_schema(log, df.schema, optional)
    else:
        path = log_path(location, name)
        df = spark.read.schema(
            _resolve_read_schema(spark, path, log, optional)
        ).parquet(path)
    return conform_to_schema(df, log, settings or DEFAULTS)


def read_logs(
    spark: SparkSession,
    location: str,
    logs: Sequence[str] = ALL_LOGS,
    settings: Settings | None = None,
    site: str | None = None,
) -> dict[str, DataFrame]:
    """Read logs into a dict keyed by name, listing files and validating schemas concurrently."""
    readers = [partial(read_log, spark, location, log, settings, site) for log in logs]
    return dict(zip(logs, run_concurrently(spark, *readers)))


def read_raw_log(spark: SparkSession, location: str, log: str) -> DataFrame:
    """Read a full log and validate its schema, preserving all source columns and types."""
    if is_catalog_location(location):
        df = spark.table(_table_name(location, log))
    else:
        df = spark.read.parquet(log_path(location, log), mergeSchema=True)
    check_schema(log, df.schema)
    return df


def stream_log(
    spark: SparkSession,
    location: str,
    log: str,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read a log as a streaming DataFrame conformed to its declared schema.

    The schema of any existing data is validated first.
    """
    # By default, late-arriving files with an old modification time would be skipped.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_catalog_location(location):
        df = reader.table(_table_name(location, log))
        check_schema(log, df.schema, optional=["hour"])
        return conform_to_schema(df, log, settings)

    path = log_path(location, log)
    schema = to_ddl(LOG_COLUMNS[log])
    is_file = filesystem.exists(spark, path) and not filesystem.is_folder(spark, path)
    if is_file or filesystem.holds(spark, path, "[!._]*"):
        schema = _resolve_read_schema(spark, path, log, optional=["hour"])
    if is_file:
        # The file stream source requires a directory or glob, so match the single file with a glob.
        path = filesystem.join(filesystem.escape_glob(location), f"{{{log}.parquet}}")
    return conform_to_schema(reader.schema(schema).parquet(path), log, settings)


def period_predicate(log: str, period: Period) -> str:
    """Build a `day` predicate limiting `log` to `period`. It prunes partitions and row groups."""
    last_day = period.last_visit_day if log == "visits" else period.last_event_day
    return f"day BETWEEN DATE '{period.first_day}' AND DATE '{last_day}'"


def _table_name(location: str, log: str) -> str:
    return f"{location.removeprefix(CATALOG_PREFIX)}.{log}"


def _type_names(schema: StructType) -> dict[str, str]:
    return {
        field.name.lower(): field.dataType.simpleString().split("(")[0]
        for field in schema
    }


def _resolve_read_schema(
    spark: SparkSession, path: str, log: str, optional: Sequence[str]
) -> str:
    """Return the declared schema as DDL, keeping the source type for columns that need a cast."""
    source_schema = spark.read.parquet(path).schema
    check_schema(log, source_schema, optional)
    columns = dict(LOG_COLUMNS[log])
    source_types = _type_names(source_schema)
    for field in source_schema:
        name = field.name.lower()
        if source_types[name] in _CONVERTIBLE_TYPES.get(columns.get(name), ()):
            columns[name] = field.dataType.simpleString()
    return to_ddl(columns)


def conform_to_schema(df: DataFrame, log: str, settings: Settings) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Timezone-aware timestamps are left unchanged when `settings.zoned_times` is "instant".
    """
    source_types = _type_names(df.schema)

    def build_cast_expr(name: str, declared_type: str) -> str:
        if source_types.get(name) == declared_type:
            return name
        if source_types.get(name) == "timestamp":
            if settings.zoned_times == "instant":
                return name
            epoch = "TIMESTAMP_NTZ '1970-01-01'"
            return f"timestampadd(MICROSECOND, unix_micros({name}), {epoch}) AS {name}"
        return f"try_cast({name if name in source_types else 'NULL'} AS {declared_type}) AS {name}"

    return df.selectExpr(
        *(
            build_cast_expr(name, declared_type)
            for name, declared_type in LOG_COLUMNS[log].items()
        )
    )
