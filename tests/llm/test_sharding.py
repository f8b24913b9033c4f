"""Tests that shard assignment is balanced, complete and deterministic."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pageworth.llm import queries, sharding
from pageworth.llm.corpus import read_table
from pageworth.llm.sharding import assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    make_documents,
    with_extra_columns,
)


def assert_shards_balanced(rows, num_shards: int, tolerance: float = 0.02) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert rows_by_shard.keys() <= set(range(num_shards))
    mean = sum(row.size for row in rows) / num_shards
    ordered, end = sorted(rows, key=lambda row: (row.shard, row.slot)), 0
    for shard in range(num_shards):
        start, end = end, end + len(rows_by_shard[shard])
        boundary_sizes = [
            row.size
            for index in (start, end)
            for row in ordered[max(index - 1, 0) : index + 1]
        ]
        assert abs(sum(row.size for row in rows_by_shard[shard]) - mean) <= max(
            tolerance * mean, *boundary_sizes
        )
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )


@pytest.mark.parametrize("samples", [12, 1], ids=["fine sample", "coarse sample"])
def test_splits_hot_key_and_colocates_small_duplicate_groups(
    spark, monkeypatch, samples
):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", samples)
    rng = random.Random(5)
    texts = [f"{number} " * rng.randrange(1, 9) for number in range(9000)]
    texts += texts[:3000] + ["the same again"] * 6000
    rows = assign_shards(make_documents(spark, texts), 7).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == list(enumerate(texts))
    assert_shards_balanced(rows, 7)

    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same again"
    ]
    assert collect_sorted_rows(
        assign_shards(make_documents(spark, texts, 1), 7)
    ) == collect_sorted_rows(rows)


def test_large_shard_is_sorted_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_BYTES", 2000)
    docs = make_documents(spark, [*map(str, range(1000, 3000)), *["same"] * 1000])
    sharded = assign_shards(docs, 2, tolerance=1).withColumn(
        "task", F.spark_partition_id()
    )
    rows = sharded.collect()
    bytes_by_task = defaultdict(int)
    for row in rows:
        bytes_by_task[row.task] += row.size
    assert_shards_balanced(rows, 2, tolerance=0.1)
    assert len(rows) == 3000 and max(bytes_by_task.values()) <= 2 * 2000


@pytest.mark.parametrize("long", [0, 200_000], ids=["even", "one long text"])
def test_shards_match_sort_and_prefix_sum_reference(spark, long):
    rng = random.Random(2)
    texts = [f"{number} " * rng.randrange(1, 90) for number in range(20_000)] + [
        "x" * long
    ]
    sharded = assign_shards(make_documents(spark, texts), 40)
    rows = sharded.withColumn("hash", F.xxhash64("text")).drop("text").collect()
    rows.sort(key=lambda row: (row.hash % 2**64, row.doc_id))
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    mean = sum(row.size for row in rows) / 40
    cumulative_size = 0
    sizes = [0] * 40
    for row in rows:
        midpoint = (cumulative_size + row.size / 2) / mean
        assert int(midpoint - 0.01) <= row.shard <= int(midpoint + 0.01)
        cumulative_size += row.size
        sizes[row.shard] += row.size
    skewed_shards = [
        shard for shard, size in enumerate(sizes) if abs(size - mean) > 0.02 * mean
    ]
    largest_doc_shard = max(rows, key=lambda row: row.size).shard
    assert all(long and abs(shard - largest_doc_shard) <= 1 for shard in skewed_shards)


def test_handles_edge_case_texts_and_oversized_document(spark):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000]
    rows = assign_shards(make_documents(spark, texts), 4).orderBy("doc_id").collect()
    assert [row.size for row in rows] == [
        len((text or "").encode()) + 16 for text in texts
    ]
    assert_shards_balanced(rows, 4)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a")]
    docs = with_extra_columns(
        documents_from_rows(spark, rows), "shard", "size", "key", "range", "task"
    )
    sharded = assign_shards(docs, 1).select(
        "doc_id size shard slot key range task".split()
    )
    assert collect_sorted_rows(sharded) == [
        (1, 17, 0, 0, *["mine"] * 3),
        (2, 17, 0, 1, *["mine"] * 3),
    ]
    assert collect_sorted_rows(
        assign_shards(docs.filter("doc_id = 2"), 1).select("shard", "slot")
    ) == [(0, 0)]
    assert assign_shards(docs.limit(0)).collect() == []


def test_write_shards_round_trips_and_rejects_existing_output(spark, tmp_path):
    docs = make_documents(spark, map(str, range(200)))
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), 3)
    sharded = assign_shards(docs, 3)
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir)).select(sharded.columns)
    ) == collect_sorted_rows(sharded)
    assert len(list(output_dir.glob("shard=*"))) == 3
    with pytest.raises(FileExistsError):
        write_shards(docs, str(output_dir), 3)


def test_query_assigns_every_document_to_a_shard(spark, site):
    sharded = queries.document_shards(spark, site)
    assert_shards_balanced(sharded.collect(), 40)
    assert collect_sorted_rows(
        sharded.select("doc_id", "text_crc32", "law", "grown_shard")
    ) == collect_sorted_rows(
        (row.doc_id, zlib.crc32(row.text.encode()), "bytes", None)
        for row in read_table(spark, site, "documents").collect()
    )
