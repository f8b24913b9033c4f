"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Document pieces are
hash-partitioned into pools, each a uniform sample of the corpus, which are packed independently.
Spark sorts each pool by descending length, so the packer streams it without buffering tokens.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.batches import chunks, enumerate_runs, counts_to_offsets, task_step
from pageworth.llm.corpus import Corpus
from pageworth.llm.parcels import MAX_TASKS
from pageworth.llm.tokens import END_ID, ID_TYPE, Encoder, to_binary, tokenizer_path

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    pool_documents: int = 16_384,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    `end_id` is appended to every document. Only documents longer than `capacity` are split, into
    full-length pieces and a remainder. Pieces are assigned, longest first, to the open sequence
    with the tightest fit. Larger pools need slightly less padding and produce fewer, longer tasks.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, token
    `ids`, and the assigned `sequence_id` and `offset`. Sequence ids may have gaps.

    Null or empty text yields one piece containing only `end_id`, and text is never truncated.
    Length ties are broken by `doc_id` and `start`, so the result is independent of partitioning.
    See `Corpus` for how null and duplicate ids are handled. Other columns are ignored, and empty
    input returns no rows.
    """
    if capacity < 1 or pool_documents < 1:
        raise ValueError("capacity and pool_documents must be positive")
    corpus = Corpus(docs)
    num_pools = max(1, math.ceil(corpus.count / pool_documents))
    split_fn = partial(
        _tokenize_and_split,
        path=tokenizer_path(tokenizer),
        end_id=end_id,
        capacity=capacity,
    )
    pack_fn = partial(_pack_pieces, capacity=capacity, pools=num_pools)
    return (
        corpus.texts.mapInArrow(split_fn, _PIECE_SCHEMA)
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_pools)).cast("int")
        )
        .repartitionById(min(num_pools, MAX_TASKS), "pool")
        .sortWithinPartitions("pool", F.desc("length"), "doc_id", "start")
        .mapInArrow(pack_fn, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, padding `ids` to `capacity` tokens.

    `doc_ids` and `lengths` list the pieces in order, for building attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


class BestFitPacker:
    """Tracks one pool's open sequences in a segment tree indexed by remaining capacity.

    A leaf stores its own index if some sequence has exactly that much free space, and an internal
    node stores the maximum of its children. Finding the best fit takes O(log(capacity)) time.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << (capacity - 1).bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence or a new one; return (sequence index, offset)."""
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            sequence_idx = self._with_room[remaining].pop()
            self._update(remaining)
        else:
            remaining = self._capacity
            sequence_idx = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_idx)
            self._update(remaining - length)
        return sequence_idx, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _update(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and tree[node] != max_remaining:
            tree[node] = max_remaining
            max_remaining = max(max_remaining, tree[node ^ 1])
            node = node // 2


@task_step
def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(path)
    for chunk in chunks(batches):
        ids, offsets = encoder.encode(chunk["text"], end_id)
        token_counts = np.diff(offsets)
        doc_idx, piece_idx = enumerate_runs(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": piece_idx * capacity,
                "length": lengths,
                "doc_tokens": token_counts[doc_idx],
                "ids": to_binary(ids, counts_to_offsets(lengths)),
            }
        )


@task_step
def _pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int, pools: int
) -> Iterator[pa.RecordBatch]:
    current_pool, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool = pool
                packer = BestFitPacker(capacity)
            sequence_idx, offset = packer.place(length)
            sequence_ids.append(sequence_idx * pools + pool)
            offsets.append(offset)
        yield (
            batch.drop_columns("pool")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
