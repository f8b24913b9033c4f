"""Synthetic logs and exports for tests. Contains no real user data."""

from __future__ import annotations

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pageworth.sources.logs import ALL_LOGS, LOG_COLUMNS

RowsByTable = Mapping[str, Sequence[dict]]

# Event times are offsets in seconds from this base timestamp (Moscow time).
NOON = datetime(2016, 11, 20, 12)
NOON_EPOCH = 1_479_632_400
DAY_S = 86_400

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def date_at_offset(seconds: float) -> date:
    return (NOON + timedelta(seconds=seconds)).date()


def view(user, seconds, request, **overrides) -> dict:
    row = {"user_id": user, "request": request, "status": "200", "hour": 12}
    return {**_make_time_fields(seconds), **row, **overrides}


def cpc(user, seconds, price, **overrides) -> dict:
    return {
        **_make_time_fields(seconds),
        "cookie": user,
        "price": price,
        "filter": 0,
        "state": 1,
        **overrides,
    }


def cpa(user, seconds, offer_price, fee=0.02, **overrides) -> dict:
    row = {"cookie": user, "offer_price": offer_price, "fee": fee}
    return {
        **_make_time_fields(seconds),
        **row,
        "filter": 0,
        "state": 1,
        "type_id": 0,
        **overrides,
    }


def visit(visit_id, user, start, duration, **overrides) -> dict:
    row = {"visit_id": visit_id, "user_id": user, "duration": duration}
    return {
        **row,
        "utc_start_time": NOON_EPOCH + start,
        "day": date_at_offset(start),
        **overrides,
    }


def write_logs(output_dir: Path, logs: RowsByTable, prefix: str = "") -> str:
    """Append one Parquet file to each of the four log tables. Each file appears atomically."""
    for log in ALL_LOGS:
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in LOG_COLUMNS[log].items()}
        )
        table_dir = output_dir / f"{prefix}{log}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(logs.get(log, ())), schema)
        pq.write_table(table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(output_dir)


def write_lines(output_dir: Path, table_name: str, lines: Sequence[str]) -> str:
    columns = {"line_id": list(range(1, len(lines) + 1)), "line": list(lines)}
    pq.write_table(pa.table(columns), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def make_edge_case_logs(seed: int) -> dict[str, list[dict]]:
    """Generate small logs with ties, boundary values, overlaps, late rows, duplicates and nulls.

    Timestamps use a coarse grid so that events often coincide with each other and with visit
    boundaries.
    """
    rng = random.Random(seed)
    users = ["crawler"] * 6 + [
        "007",
        "7",
        "7 ",
        " ",
        "анна",
        "u1",
        "u5",
        "u9",
        "u11",
        "",
        None,
    ]
    requests = [
        *["/product/7340215", "/product--phone/7340215/reviews?from=a b"] * 2,
        *["/product/007340215", "/brands/7340215", "/product/1#top", "/catalog/5/list"],
        *[
            "/catalog/5",
            "/offer/",
            '/offer/a,"b" ',
            "/collections/～",
            "/collections/\U0001f381",
        ],
        *[
            "/articles/A:1",
            "/articles/a:1",
            "/search?q=1",
            "/",
            "",
            "cart/x",
            "/product/x",
            None,
        ],
    ]
    last_day = 11 * DAY_S
    base_offsets = [
        -21 * DAY_S,
        -9 * DAY_S,
        -6 * DAY_S,
        0,
        2400,
        43_000,
        last_day,
        last_day + 43_000,
    ]

    def random_offset() -> int:
        return (
            rng.choice(base_offsets)
            + 30 * rng.randrange(21)
            + rng.choice([0, 0, 0, -1, 1])
        )

    def random_amount(scale: int) -> float | None:
        return rng.choice(
            [None, 0.0, -scale / 7, *(rng.uniform(1, scale) for _ in range(7))]
        )

    def random_flags() -> dict:
        return {
            "filter": rng.choice([0] * 6 + [None, 3]),
            "state": rng.choice([1] * 9 + [None, 2]),
        }

    def inject_anomalies(rows: list[dict], add_duplicates: bool = True) -> list[dict]:
        for row in rows:
            row["day"] += timedelta(days=rng.choice([0] * 8 + [1, 3]))
            if rng.random() < 0.05:
                row[rng.choice([name for name in row if name != "visit_id"])] = None
        duplicates = (
            rng.choices(rows, k=len(rows) // 8) + rows[:6] * 20
            if add_duplicates
            else []
        )
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    durations = [-90, -30, 0, 1, 30, 60, 60, 120, 120, 300, 330, 2 * DAY_S]
    views = [
        view(
            rng.choice(users),
            random_offset() + rng.choice([0, 0, 0.9]),
            rng.choice(requests),
            hour=hour,
        )
        for hour in rng.choices([4, 12], k=1500)
    ]
    cpc_clicks = [
        cpc(rng.choice(users), random_offset(), random_amount(100), **random_flags())
        for _ in range(350)
    ]
    cpa_clicks = [
        cpa(
            rng.choice(users),
            random_offset(),
            random_amount(9000),
            type_id=type_id,
            **random_flags(),
        )
        for type_id in rng.choices([0, 0, None, 1], k=150)
    ]
    visits = [
        visit(i, rng.choice(users), random_offset(), rng.choice(durations))
        for i in range(260)
    ]
    return {
        "page_views": inject_anomalies(views),
        "cpc_clicks": inject_anomalies(cpc_clicks),
        "cpa_clicks": inject_anomalies(cpa_clicks),
        "visits": inject_anomalies(visits, add_duplicates=False),
    }


def _make_time_fields(seconds: float) -> dict:
    return {
        "eventtime": NOON + timedelta(seconds=seconds),
        "day": date_at_offset(seconds),
    }
