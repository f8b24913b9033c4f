"""Tests that RecordShuffler preserves records and keeps blocks compact at any bucket count."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pageworth.llm.batches import mix_hash
from pageworth.llm.parcels import RecordShuffler
from tests.llm.made_up import get_executed_plan

FIELDS = np.dtype([("wide", "<i8"), ("narrow", "<i4"), ("flag", "i1")])
RECORDS = [
    (-(2**63), -(2**31), -128),
    (2**63 - 1, 2**31 - 1, 127),
    *((number**7, number**3, number % 2) for number in range(-300, 300)),
]


@pytest.mark.parametrize("hops", [1, 2])
def test_shuffle_routes_records_unchanged_to_hash_buckets(spark, request, hops):
    if hops == 2:
        request.getfixturevalue("two_hops")
    shuffler = RecordShuffler(FIELDS, 11)

    def pack(batches):
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.schema.names}
            yield shuffler.pack(mix_hash(columns["wide"]), **columns)

    def read_bucket(chunks):
        yield pa.record_batch({"records": [np.concatenate(list(chunks)).tolist()]})

    expected = defaultdict(list)
    for hash_value, record in zip(
        mix_hash(np.array(RECORDS, FIELDS)["wide"]).tolist(), RECORDS
    ):
        expected[(hash_value >> 32) * 11 >> 32].append(list(record))

    df = spark.createDataFrame(RECORDS, "wide long, narrow int, flag byte")
    blocks = shuffler.deliver(df, pack)
    buckets = blocks.mapInArrow(
        shuffler.per_bucket(read_bucket), "records array<array<long>>"
    ).collect()
    assert sorted(sorted(row.records) for row in buckets) == sorted(
        map(sorted, expected.values())
    )
    assert get_executed_plan(blocks).count("Exchange") == hops


def test_empty_input_produces_no_blocks():
    empty = np.empty(0, np.uint64)
    assert (
        len(RecordShuffler(FIELDS, 7).pack(empty, **dict.fromkeys(FIELDS.names, empty)))
        == 0
    )


@pytest.mark.parametrize("buckets", [30, 3000, 6_000_000])
def test_doc_ids_and_positions_compress_well_at_any_bucket_count(buckets):
    word_indices = np.arange(700_000)
    hashes = np.random.default_rng(0).integers(0, 2**64, len(word_indices), np.uint64)
    columns = {
        "wide": 10**10 + word_indices // 500,
        "narrow": word_indices % 500,
        "flag": word_indices * 0,
    }
    blocks = RecordShuffler(FIELDS, buckets).pack(hashes, **columns)
    compressed = pa.compress(b"".join(blocks["planes"].to_pylist()), "lz4")
    assert len(word_indices) / len(blocks) > 200
    assert len(compressed) / len(word_indices) < 6
