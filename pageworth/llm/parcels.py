"""Shuffle small per-word records by packing them into binary payloads.

With one row per record, row overhead would exceed the data itself. Instead, a single payload row
holds all records that a chunk of text sends to one hash bucket. Payloads are stored as byte planes:
the first byte of every record, then the second, and so on. Most planes are nearly constant, so they
compress very well during the shuffle.

A very large corpus has more buckets than a chunk has words. To avoid tiny payloads, records are
then shuffled in two stages: first to a group of adjacent buckets, then to their target bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.batches import stream_groups, run_starts, task_step
from pageworth.llm.corpus import Corpus
from pageworth.runtime import task_count

# Target amount of source text per bucket, regardless of corpus size.
BUCKET_TEXT_BYTES = 8 * 2**20
# Above this bucket count, a task processes multiple buckets sequentially.
MAX_TASKS = 200_000
# Above this bucket count, use a two-stage shuffle. Results are unaffected.
MAX_DIRECT_BUCKETS = 8192
# Target output batch size, kept small because both the worker and the JVM copy each batch.
OUTPUT_BATCH_BYTES = 2**20
# Small batches from the same bucket are coalesced on read until they reach this size.
READ_CHUNK_BYTES = 16 * 2**20

_PAYLOAD_SCHEMA = "bucket int, planes binary"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def bucket_count(corpus: Corpus) -> int:
    spark = corpus.docs.sparkSession
    return max(
        task_count(spark), task_count(spark, corpus.text_bytes / BUCKET_TEXT_BYTES)
    )


class RecordShuffler:
    """Shuffles numeric records of type `record_dtype` into `num_buckets` hash buckets."""

    def __init__(self, record_dtype: np.dtype, num_buckets: int) -> None:
        self._fields = record_dtype
        self._buckets = num_buckets
        self._district = (
            1 if num_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(num_buckets)
        )
        routing_fields = [] if self._district == 1 else [("bucket", "<i4")]
        self._outgoing = np.dtype(record_dtype.descr + routing_fields)

    def pack(self, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Encode records as payloads, assigning each record to a bucket by its unsigned hash."""
        bucket_ids = (hashes >> 32) * np.uint64(self._buckets) >> 32
        columns["bucket"] = bucket_ids
        records = np.empty(len(bucket_ids), self._outgoing)
        for name in self._outgoing.names:
            records[name] = columns[name]
        return self._parcels(bucket_ids // self._district, records)

    def deliver(self, rows: DataFrame, step: BatchTransform) -> DataFrame:
        """Apply `step` to pack `rows` into payloads, then repartition and sort them by bucket."""
        payloads = rows.mapInArrow(partial(_rebatch_output, step), _PAYLOAD_SCHEMA)
        num_partitions = min(self._buckets, MAX_TASKS)
        if self._district > 1:
            num_groups = math.ceil(self._buckets / self._district)
            num_salts = math.ceil(num_partitions / num_groups)
            # Salt by source partition id to spread each bucket group and stay stable on retries.
            salted_key = (
                F.col("bucket") * num_salts + F.spark_partition_id() % num_salts
            )
            shuffled = payloads.withColumn("lane", salted_key).repartitionById(
                num_groups * num_salts, "lane"
            )
            payloads = shuffled.mapInArrow(self._forward, _PAYLOAD_SCHEMA)
        return payloads.repartitionById(num_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    def per_bucket(
        self, process_bucket: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]]
    ) -> BatchTransform:
        """Build a transform that decodes shuffled payloads and calls `process_bucket` per bucket.

        Records are passed as structured arrays of at most `READ_CHUNK_BYTES` plus one Arrow batch.
        """

        @task_step
        def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket_batches in stream_groups(batches, ["bucket"]):
                yield from process_bucket(
                    _read_record_chunks(bucket_batches, self._fields)
                )

        return transform

    @task_step
    def _forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _decode_records(batch, self._outgoing)
            values = records[list(self._fields.names)].astype(self._fields)
            yield self._parcels(records["bucket"], values)

    def _parcels(self, targets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        # Downcast because NumPy sorts narrow integer types in linear time.
        targets = targets.astype(np.min_scalar_type(self._buckets))
        record_size = records.itemsize
        order = np.argsort(targets, kind="stable")
        starts = run_starts(targets[order])
        offsets = (np.append(starts, len(order)) * record_size).astype(np.int32)
        byte_matrix = records.view(np.int8).reshape(-1, record_size)
        planes = np.empty(records.nbytes, np.int8)
        for row_indices, payload in zip(
            np.split(order, starts[1:]), np.split(planes, offsets[1:-1])
        ):
            payload.reshape(record_size, -1)[:] = byte_matrix.take(
                row_indices, axis=0
            ).T
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(planes)]
        return pa.record_batch(
            {
                "bucket": targets[order[starts]].astype(np.int32),
                "planes": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )


def _rebatch_output(
    step: BatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, step(batches)):
        batch_size = math.ceil(len(batch) * OUTPUT_BATCH_BYTES / batch.nbytes)
        yield from (
            batch.slice(start, batch_size) for start in range(0, len(batch), batch_size)
        )


def _read_record_chunks(
    parts: Iterator[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    for batch in parts:
        while (
            batch.nbytes < READ_CHUNK_BYTES
            and (next_batch := next(parts, None)) is not None
        ):
            batch = pa.concat_batches([batch, next_batch])
        yield _decode_records(batch, record_dtype)


def _decode_records(payloads: pa.RecordBatch, record_dtype: np.dtype) -> np.ndarray:
    record_size = record_dtype.itemsize
    buffers = [
        np.frombuffer(planes.as_buffer(), np.int8) for planes in payloads["planes"]
    ]
    byte_matrix = np.empty(
        (sum(map(len, buffers)) // record_size, record_size), np.int8
    )
    np.concatenate(
        [buffer.reshape(record_size, -1).T for buffer in buffers], out=byte_matrix
    )
    return byte_matrix.reshape(-1).view(record_dtype)
