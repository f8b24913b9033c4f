"""Range-partition a corpus into size-balanced shards using sampled boundaries.

Documents are sorted by text hash and then by id, which distributes sources evenly and keeps
identical texts adjacent. A size-weighted sample splits the key space into many narrow ranges, whose
exact sizes are then computed. Oversized ranges are resampled and split again, and consecutive
ranges are grouped into shards. Each task sorts whole ranges, so a large corpus uses more ranges
than balancing alone requires, up to a fixed limit that also bounds the sample size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.llm.columns import unique_column_name, text_or_empty
from pageworth.llm.corpus import Corpus
from pageworth.runtime import among, materialize, scratch_scope, task_count
from pageworth.sources.literals import literal_rows

# Bytes per record in addition to its text: an id and a length.
RECORD_OVERHEAD = 16

# Target bytes per sort task, with a lower bound expressed as a fraction of the corpus.
TASK_BYTES = 256 * 2**20
MIN_TASK_SHARE = 1 / 50_000

_SAMPLES_PER_RANGE = 12
# The sort key concatenates the text hash and the id, each padded to this many hex digits.
_HEX_DIGITS = 16
# Appending this to a prefix gives an upper bound for all keys with that prefix.
_SUCCESSOR_SUFFIX = "~"


def assign_shards(
    docs: DataFrame, shards: int = 40, tolerance: float = 0.02
) -> DataFrame:
    """Range-partition the documents into `shards` shards of nearly equal byte size.

    Each document is assigned to the shard containing its byte midpoint, to within `tolerance` / 2
    times the mean shard size. A shard's size is therefore within the tolerance unless a larger
    document straddles one of its boundaries. Identical texts share a shard unless their combined
    size exceeds the tolerance.

    Adds `size` (UTF-8 text bytes plus `RECORD_OVERHEAD`), `shard`, and `slot` (the contiguous,
    zero-based position within the shard). Existing columns with these names are overwritten, and
    all others are preserved.

    Null text is treated as empty. Documents are never split, so shards can be empty when a single
    document exceeds the shard size. Identical texts are ordered by id, and the result is
    independent of input partitioning. See `Corpus` for how null and duplicate ids are handled.
    Empty input produces empty output.
    """
    if shards < 1 or not 0 < tolerance <= 1:
        raise ValueError("shards must be positive, and tolerance above 0 and at most 1")
    spark = docs.sparkSession
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    records = Corpus(docs).docs.drop("shard", "slot").withColumn("size", size)
    with scratch_scope():
        keys = materialize(records.select(_sort_key().alias("key"), "size"))
        boundaries, ranges = _compute_balanced_ranges(keys, tolerance / shards)

    key_col, range_col, task_col = (
        unique_column_name(records, name) for name in ("key", "range", "task")
    )
    estimated_tasks = min(sum(row.bytes for row in ranges) / TASK_BYTES, len(ranges))
    num_tasks = max(task_count(spark), task_count(spark, estimated_tasks))
    schema = f"{range_col} int, {task_col} int, shard int, slot long"
    assignments = literal_rows(
        spark, list(_assign_ranges(ranges, shards, num_tasks)), schema
    )
    offset_in_range = (
        F.row_number().over(Window.partitionBy(range_col, task_col).orderBy(key_col))
        - 1
    )
    return (
        records.withColumn(key_col, _sort_key())
        .withColumn(range_col, _range_index(F.col(key_col), boundaries))
        .join(F.broadcast(assignments), range_col, "left")
        .repartitionById(num_tasks, task_col)
        .withColumn("slot", F.col("slot") + offset_in_range)
        .drop(key_col, range_col, task_col)
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int = 40, tolerance: float = 0.02
) -> None:
    """Write the output of `assign_shards` to a new `folder` as Parquet, partitioned by shard."""
    if filesystem.exists(docs.sparkSession, folder):
        raise FileExistsError(folder)
    sharded_df = assign_shards(docs, shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(folder)


def _compute_balanced_ranges(
    keys: DataFrame, max_fraction: float
) -> tuple[list[str], list[Row]]:
    """Return range boundaries and exact per-range statistics.

    Only single-record ranges may exceed `max_fraction` of the total bytes.
    """
    (total_bytes,) = keys.agg(F.sum("size")).fillna(0).first()
    max_bytes = min(
        max_fraction * total_bytes, max(TASK_BYTES, MIN_TASK_SHARE * total_bytes)
    )
    boundaries: list[str] = []
    for attempt in count():
        ranged_df = keys.withColumn("range", _range_index(F.col("key"), boundaries))
        ranges = ranged_df.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.expr(
                f"left(min(key), {_HEX_DIGITS}) = left(max(key), {_HEX_DIGITS}) AS one_text"
            ),
        )
        ranges = sorted(ranges.collect())
        oversized = {
            row.range: row.one_text
            for row in ranges
            if row.bytes > max_bytes and row.rows > 1
        }
        if not oversized:
            return boundaries, ranges

        new_boundaries = set()
        for range_id, key in _sample_weighted_quantiles(
            ranged_df.filter(among("range", oversized)), max_bytes / 2, attempt
        ):
            boundary = key if oversized[range_id] else key[:_HEX_DIGITS]
            # A range still oversized after a split may be skewed by one text, so isolate that text.
            new_boundaries |= (
                {boundary, boundary + _SUCCESSOR_SUFFIX} if attempt else {boundary}
            )
        boundaries = sorted(new_boundaries.union(boundaries))


def _sample_weighted_quantiles(
    ranged_df: DataFrame, step: float, seed: int
) -> list[tuple[int, str]]:
    """Return (range, key) pairs roughly `step` bytes apart, using a size-weighted sample."""
    bytes_per_sample = step / _SAMPLES_PER_RANGE
    uniform_draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(2**32)) / 2**32
    sample = (
        ranged_df.filter(uniform_draw * bytes_per_sample < F.col("size"))
        .toArrow()
        .sort_by("key")
    )
    quantile_ids = (
        np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample)) // step
    )
    quantiles = sample.take(np.flatnonzero(np.diff(quantile_ids, prepend=0)))
    return list(zip(quantiles["range"].to_pylist(), quantiles["key"].to_pylist()))


def _assign_ranges(
    ranges: Sequence[Row], shards: int, num_tasks: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (range, task, shard, first slot), assigning each range by its byte midpoint."""
    total_bytes, offset, next_slots = sum(row.bytes for row in ranges), 0, [0] * shards
    for row in ranges:
        task, shard = (
            n * (2 * offset + row.bytes) // (2 * total_bytes)
            for n in (num_tasks, shards)
        )
        yield row.range, task, shard, next_slots[shard]
        offset += row.bytes
        next_slots[shard] += row.rows


def _sort_key() -> Column:
    parts = (F.xxhash64(text_or_empty()), F.col("doc_id").cast("long"))
    return F.concat(*(F.lpad(F.hex(part), _HEX_DIGITS, "0") for part in parts))


def _range_index(key: Column, boundaries: Sequence[str]) -> Column:
    """Return the range index of `key`: the number of boundaries less than or equal to it."""
    if not boundaries:
        return F.lit(0)
    boundary_array = np.array(boundaries, f"S{2 * _HEX_DIGITS + 1}")

    def search_boundaries(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False).astype(boundary_array.dtype)
        return pa.array(np.searchsorted(boundary_array, keys, side="right"), pa.int32())

    return F.arrow_udf(search_boundaries, "int")(key)
