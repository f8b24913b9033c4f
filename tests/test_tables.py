"""Test StoredTable reads and writes, using a dictionary as the reference model."""

import random

import pytest
from pyspark.sql import functions as F

from pageworth.operators import lookups
from pageworth.sources.literals import literal_rows
from pageworth.sources.tables import DELETED, StoredTable
from tests.compare import collect_sorted_rows
from tests.shuffles import count_shuffled_rows

COLUMNS = {"id": "int", "value": "double"}
SCHEMA = "id int, value double"


@pytest.fixture(params=["0", "id % 5"], ids=["whole", "parted"])
def table(request, spark, tmp_path):
    path = str(tmp_path / "my table-[1]")
    return StoredTable(
        spark, path, COLUMNS, ["id"], snapshot_every=3, bucket=request.param
    )


def reopen_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, table.path, table.columns, table.key)


def test_every_step_can_be_read_back_across_snapshots(spark, table):
    rng, state, expected_states = random.Random(8), {}, []
    assert collect_sorted_rows(table.read()) == []
    for step in range(6):
        changes = [
            (key, rng.random(), rng.random() < 0.3) for key in rng.sample(range(12), 6)
        ]
        table.write(step, literal_rows(spark, changes, f"{SCHEMA}, {DELETED} boolean"))
        state |= {key: None if deleted else value for key, value, deleted in changes}
        expected_states.append(
            collect_sorted_rows(item for item in state.items() if item[1] is not None)
        )
    for instance in (table, reopen_table(table)):
        assert [
            collect_sorted_rows(instance.read(step)) for step in instance.steps()
        ] == expected_states


def test_replace_writes_only_changed_rows(spark, table):
    table.write(
        0,
        literal_rows(
            spark, [(1, 1.0), (2, None), (3, 3.0), (4, 4.0), (9, 9.0)], SCHEMA
        ),
    )
    new_df = literal_rows(spark, [(1, 1.0), (2, None), (3, None), (5, 5.0)], SCHEMA)
    table.replace(1, table.read().filter("id < 9"), new_df)
    assert collect_sorted_rows(table.changes(1)) == [
        (3, None, False),
        (4, 4.0, True),
        (5, 5.0, False),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        [*collect_sorted_rows(new_df), (9, 9.0)]
    )


def test_read_does_not_shuffle_unchanged_rows(spark, table, large_tables, monkeypatch):
    table.write(0, spark.range(5000).selectExpr("id", "0D AS value"))
    changes_df = spark.range(0, 5000, 100).selectExpr(
        "id", "1D AS value", f"id = 0 AS {DELETED}"
    )
    table.write(1, changes_df)
    expected = collect_sorted_rows(
        (key, float(key % 100 == 0)) for key in range(1, 5000)
    )
    assert count_shuffled_rows(table.read()) < 250
    assert collect_sorted_rows(table.read()) == expected
    monkeypatch.setattr(lookups, "FILTER_WORDS", 2)
    assert collect_sorted_rows(table.read()) == expected


def test_write_is_atomic_and_idempotent_per_step(spark, table):
    df = spark.range(4).selectExpr("id", "1D AS value")
    failing_expr = F.expr("if(id = 3, raise_error('lost executor'), 0)")
    with pytest.raises(Exception, match="lost executor"):
        table.write(5, df.withColumn("value", failing_expr))
    assert table.steps() == reopen_table(table).steps() == []
    table.write(5, df)
    reopen_table(table).write(5, df.withColumn("value", F.lit(2.0)))
    assert collect_sorted_rows(reopen_table(table).read()) == collect_sorted_rows(df)
    with pytest.raises(ValueError, match="cannot go back"):
        table.write(4, df)


def test_table_without_key_appends_rows(spark, tmp_path):
    append_only_table = StoredTable(spark, str(tmp_path), COLUMNS, snapshot_every=1)
    for step in range(3):
        append_only_table.write(step, literal_rows(spark, [(1, 1.0)], SCHEMA))
    assert collect_sorted_rows(append_only_table.read()) == [(1, 1.0)] * 3


def test_snapshot_includes_only_frequently_updated_partition(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), COLUMNS, ["id"], snapshot_every=2, span="id DIV 10"
    )
    table.write(0, spark.range(30).selectExpr("id", "0D AS value"))
    for step in (1, 2):
        table.write(step, literal_rows(spark, [(25, float(step))], SCHEMA))
    assert [partition.name for partition in tmp_path.glob("snapshot-*/_span=*")] == [
        "_span=2"
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        (key, 2.0 * (key == 25)) for key in range(30)
    )
    assert collect_sorted_rows(table.read(parts=table.parts(2)).select("id")) == list(
        zip(range(20, 30))
    )
