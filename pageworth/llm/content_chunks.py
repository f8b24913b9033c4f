"""Index line boundaries using content-defined chunks, whose summaries are cached across texts.

A rolling hash picks chunk boundaries, so a passage is chunked the same way at any offset. See
Muthitacharoen, Chen and Mazières, "A Low-bandwidth Network File System" (2001).
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pageworth.llm.batches import enumerate_runs

WINDOW_BYTES = 32
TARGET_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 2048
# Number of chunks in each task's LRU cache. Does not affect results.
CHUNK_CACHE_SIZE = 2**14

_HASHED_AT_ONCE = 2**16
_GEAR_TABLE = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
# In UTF-8, the bytes that follow a code point's leading byte.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class ChunkSummary(NamedTuple):
    """The number of code points starting in a chunk, and the code point offset of each unit end."""

    chars: int
    ends: array


class UnitIndex:
    """An index of a text's units (e.g. lines), built only from its chunk summaries.

    Attributes:
        units: the number of units. Any text after the last delimiter counts as one more.
    """

    def __init__(self, summaries: list[ChunkSummary]) -> None:
        self._summaries = summaries
        self._chars = [0, *accumulate(summary.chars for summary in summaries)]
        self._ends = [0, *accumulate(len(summary.ends) for summary in summaries)]
        self.units = self._ends[-1] + (self.chars_of(self._ends[-1]) < self._chars[-1])

    def chars_of(self, n_units: int) -> int:
        """Return the number of code points in the first `n_units` units."""
        if not 0 < n_units <= self._ends[-1]:
            return self._chars[-1] if n_units else 0
        chunk = bisect_left(self._ends, n_units) - 1
        return (
            self._chars[chunk]
            + self._summaries[chunk].ends[n_units - self._ends[chunk] - 1]
        )


class UnitIndexer:
    """Indexes texts whose units end with any of the ASCII characters in `delimiters`.

    Attributes:
        summary: returns a chunk's summary through an LRU cache. Chunks are looked up by hash and
            then compared byte for byte, so hash collisions are safe.
    """

    def __init__(
        self, delimiters: str = "\n", remembered: int = CHUNK_CACHE_SIZE
    ) -> None:
        self._end = re.compile(b"[%b]" % re.escape(delimiters.encode("ascii")))
        self.summary = lru_cache(remembered)(self._summarize)

    def outlines(self, texts: pa.Array) -> Iterator[UnitIndex]:
        """Yield a `UnitIndex` for each text. `texts` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = memoryview(content or b"")
        boundaries = find_chunk_boundaries(np.frombuffer(content, np.uint8), offsets)
        for first, last in pairwise(np.searchsorted(boundaries, offsets).tolist()):
            chunks = pairwise(boundaries[first : last + 1].tolist())
            yield UnitIndex(
                [self.summary(bytes(content[start:end])) for start, end in chunks]
            )

    def _summarize(self, chunk: bytes) -> ChunkSummary:
        leading = chunk.translate(None, _UTF8_CONTINUATION_BYTES)
        return ChunkSummary(
            len(leading), array("H", [m.end() for m in self._end.finditer(leading)])
        )


def find_chunk_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of chunk boundaries, including all text `offsets`.

    A boundary follows each window whose hash is below the threshold, unless another such window or
    the previous text ends inside it. Longer spans are split every `MAX_CHUNK_BYTES` bytes.
    """
    blocks = range(offsets[0], offsets[-1], _HASHED_AT_ONCE)
    candidates = [
        _find_candidate_boundaries(content[: offsets[-1]], start) for start in blocks
    ]
    candidates = np.sort(np.concatenate([offsets, *candidates]))
    boundaries = np.union1d(
        offsets, candidates[1:][np.diff(candidates) >= WINDOW_BYTES]
    )
    span_idx, chunk_idx = enumerate_runs(-(-np.diff(boundaries) // MAX_CHUNK_BYTES))
    return np.append(boundaries[span_idx] + chunk_idx * MAX_CHUNK_BYTES, boundaries[-1])


def _find_candidate_boundaries(content: np.ndarray, start: int) -> np.ndarray:
    """Return the end offsets of windows with a below-threshold gear hash in the block at `start`.

    The hash shifts by one bit per byte, so it depends only on the last 32 bytes. It is vectorized
    over the whole block by repeatedly doubling the window length.
    """
    overlap = min(start, WINDOW_BYTES - 1)
    hashes = _GEAR_TABLE.take(content[start - overlap : start + _HASHED_AT_ONCE])
    length = 1
    while length < WINDOW_BYTES:
        hashes[length:] += hashes[:-length] << length
        length *= 2
    return start + 1 + np.flatnonzero(hashes[overlap:] < 2**32 // TARGET_CHUNK_BYTES)
